"""Laws the operators obey on the full sf0.01 tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from partgraph.functions.keys import strict_key
from partgraph.operators import audience as audience_ops
from partgraph.operators import catalog as cat
from partgraph.operators import equivalence as eq
from partgraph.plans import catalog, parts
from partgraph.schemas import DEFAULT_CATEGORY
from partgraph.sources import tables


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_strict_key_laws(spark, sf001):
    keys = parts.strict_part_keys(spark, sf001)
    assert keys.filter(strict_key("part_key") != F.col("part_key")).isEmpty()
    assert keys.filter(strict_key(F.lower("spelling")) != F.col("part_key")).isEmpty()
    assert keys.filter(F.col("part_key").isNull()).isEmpty()


def test_short_lines_extract_and_headers_make_up_the_catalogue(spark, sf001):
    lines = tables.catalog_lines(spark, sf001)
    header = cat.header_line(lines)
    headers = lines.filter(F.col("line") == header).count()
    total = catalog.extract_catalog(spark, sf001).count() + catalog.catalog_short_lines(spark, sf001).count() + headers
    assert total == lines.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    relations = tables.relations(spark, sf001)
    equiv = tables.equiv_pairs(spark, sf001)
    base = rows(eq.label_direct_pairs(relations, equiv, DEFAULT_CATEGORY, DEFAULT_CATEGORY))
    shuffled = rows(eq.label_direct_pairs(relations.repartition(3), equiv.repartition(5), DEFAULT_CATEGORY, DEFAULT_CATEGORY))
    assert base == shuffled


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {node: find(node) for node in list(parent)}


def test_searcher_counts_with_one_hot_part(spark):
    import random

    rng = random.Random(5)
    searches = [("HOT", "MCU", f"10.0.0.{rng.randrange(40)}", rng.choice(["a", "b", None])) for _ in range(400)]
    searches += [
        (f"P{rng.randrange(50)}", "MCU", f"10.0.1.{rng.randrange(30)}", rng.choice(["a", None])) for _ in range(800)
    ]
    log = spark.createDataFrame(searches, "part_number string, category string, ct_remote_address string, ct_user_agent string")
    got = {r.part_number: r.cnt for r in audience_ops.unique_users_per_part(log, "MCU").collect()}
    users = {}
    for part, _, address, agent in searches:
        users.setdefault(part, set()).add((address, agent))
    assert got == {part: len(seen) for part, seen in users.items()}
    plan = audience_ops.unique_users_per_part(log, "MCU")._jdf.queryExecution().executedPlan().toString()
    first_exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-1]
    # The first shuffle spreads the hot part over tasks by (part, searcher).
    assert "ct_remote_address" in first_exchange and "ct_user_agent" in first_exchange
