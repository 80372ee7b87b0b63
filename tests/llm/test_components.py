import random

from marginbook.llm.components import connected_components
from tests.llm.support import brute_force_components, table
from tests.support import configured


def test_finds_components_spanning_multiple_blocks(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = {*zip(chain, chain[1:]), *((599, leaf) for leaf in range(300, 599))}
    edges |= {tuple(rng.sample(range(600, 900), 2)) for _ in range(200)}
    labels = brute_force_components(
        range(900), lambda src, dst: (src, dst) in edges or (dst, src) in edges
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = connected_components(
            table(spark, "a long, b long", sorted(edges))
        ).collect()
    assert sorted(actual) == [
        (node, labels[node])
        for node in sorted({node for edge in edges for node in edge})
    ]
