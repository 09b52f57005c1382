"""Connected components against repeated relabelling on a random graph."""

import random

from riskstream.operators import components


def test_connected_components(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(n, n + 1) for n in range(400, 440)]
    name = {n: n for e in edges for n in e}
    for _ in range(60):
        for a, b in edges:
            name[a] = name[b] = min(name[a], name[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    alone = {n for a, b in edges if a == b for n in [a]} - {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == {n: c for n, c in name.items() if n not in alone}
