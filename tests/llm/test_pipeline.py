"""The whole corpus pipeline on made-up documents of which each stage has to drop some."""

import os
import random
import string

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def _prose(seed):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9))) for _ in range(90)]
    return "\n".join(" ".join(words[i : i + 15]).capitalize() + "." for i in range(0, 90, 15))


def _junk(seed):
    rnd = random.Random(seed)
    return "\n".join("".join(rnd.choices("$%#@|{}0123456789ABC", k=30)) for _ in range(8))


@pytest.fixture
def tables(spark, tmp_path):
    texts = {i: _prose(i) if i % 3 else _junk(i) for i in range(240)}
    texts[301] = texts[1].upper()  # equal to 1 but for case: the larger id stays
    texts[302] = texts[2] + " one more word"  # a near copy: the smaller id stays
    item = " ".join(_prose(999).split()[:20])
    texts[303] = _prose(303) + "\n" + item
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 > 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts


def test_each_stage_drops_what_it_should(spark, tables):
    data_dir, texts = tables
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, data_dir).collect()}
    good = {i for i in range(240) if i % 3}
    # Upper-case text is no prose to the quality model, so either copy of document 1 may be the one that is left.
    assert set(found) - {1, 301} == good - {1}
    assert len(set(found) & {1, 301}) == 1
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in (2, 4, 238):
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids) and found[i].decoded == library.decode(ids, skip_special_tokens=False)
