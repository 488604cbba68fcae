"""Connected components of made-up graphs."""

from collections import defaultdict

from qualimetry.operators.components import connected_components


def test_long_chain_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, i) for i in range(1001, 1060)]
    edges = [*chain, *star, (5000, 5000), (None, 3), (12, 11)]
    groups = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect():
        groups[r.component].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(151)), list(range(1000, 1060)), [5000]]
