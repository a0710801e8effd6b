"""Name matching through the crosswalk: exact, case- and space-sensitive."""

from rentlens.operators.crosswalk import alias_bridge, crosswalk_join


def test_crosswalk_edge_cases(spark):
    aliases = spark.createDataFrame(
        [
            ("R1", "survey", "Alpha;Beta;Alpha"),
            ("R2", "survey", "Alpha;Gamma "),
            ("R3", "survey", None),
            ("R4", "survey", ""),
            ("R5", "listing", "Delta"),
        ],
        "region_name string, source string, aliases string",
    )
    rows = spark.createDataFrame(
        [("Alpha",), ("Beta",), ("Gamma",), ("Gamma ",), ("Alph",), ("Delta",), ("alpha",)], "area string"
    )
    got = sorted(tuple(r) for r in crosswalk_join(rows, aliases, "area", "survey").collect())
    # A name in two lists matches both regions; a name twice in one list matches once;
    # substrings, other cases and other sources do not match.
    assert got == [("Alpha", "R1"), ("Alpha", "R2"), ("Beta", "R1"), ("Gamma ", "R2")]


def test_bridge_null_and_empty_lists(spark):
    aliases = spark.createDataFrame(
        [("R3", "survey", None), ("R4", "survey", ""), ("R6", "report", "A;;A")],
        "region_name string, source string, aliases string",
    )
    got = sorted(tuple(r) for r in alias_bridge(aliases).collect())
    assert got == [("R4", "survey", ""), ("R6", "report", ""), ("R6", "report", "A")]
