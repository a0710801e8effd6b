import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts; ids count from 0 unless given."""

    def make(texts, ids=None, **extra):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, *[v for v in extra.values()]) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in extra)]))

    return make
