"""Shortest chains between nodes, against a search from each node in turn.
All links are made up."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from partgraph.operators.chains import shortest_chains


def distances(links, start):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for other in near[node] - found.keys():
            found[other] = found[node] + 1
            queue.append(other)
    return found


@pytest.mark.parametrize("links", [
    [(n, n + 1) for n in range(11)] + [(20, 21), (21, 21)],
    [(0, n) for n in range(1, 40)] + [(5, 50), (50, 51)],
    [(random.Random(n).randint(0, 45), random.Random(n + 99).randint(0, 45)) for n in range(50)],
], ids=["path", "hub", "random"])
def test_chains_are_shortest_and_made_of_links(spark, links):
    nodes = sorted({node for link in links for node in link})
    chosen = random.Random(3)
    pairs = [(chosen.choice(nodes), chosen.choice(nodes)) for _ in range(80)]
    found = shortest_chains(
        spark.createDataFrame(pairs + pairs[:9], "a long, b long"), spark.createDataFrame(links, "u long, v long")
    ).collect()
    hops = {(a, b): distances(links, a).get(b) for a, b in pairs if a != b}
    assert {(row.a, row.b): len(row.chain) - 1 for row in found} == {pair: n for pair, n in hops.items() if n is not None}
    assert len({(row.a, row.b) for row in found}) == len(found)
    either_way = {*links, *((b, a) for a, b in links)}
    for row in found:
        assert (row.chain[0], row.chain[-1]) == (row.a, row.b)
        assert all(step in either_way for step in zip(row.chain, row.chain[1:]))
