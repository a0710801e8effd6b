"""Networks of hosts, made up for the test."""

from rentlens.plans.hosts import license_networks


def test_hosts_are_linked_through_others(spark):
    rows = [
        (1, 10, " L-1 "), (2, 20, "L-1"), (2, 21, "L-2"), (3, 30, "L-2"), (3, 31, None),
        (4, 40, "Exempt"), (5, 50, "EXEMPT "), (6, 60, ""), (7, 70, "  "), (8, 80, "l-1"), (9, 90, "L-9"), (9, 90, "L-9"),
    ]
    rows += [(100 + i, 1000 + i, f"C-{i // 2}") for i in range(6)] + [(101 + i, 1001 + i, f"D-{i // 2}") for i in range(4)]
    found = license_networks(spark.createDataFrame(rows * 2, "host_id bigint, id bigint, license string")).collect()
    expected = {(h, 1, 3, 5) for h in (1, 2, 3)} | {(100 + i, 100, 6, 6) for i in range(6)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_shared_number(spark):
    assert license_networks(spark.createDataFrame([(1, 1, "x"), (2, 2, "y")], "host_id bigint, id bigint, license string")).collect() == []
