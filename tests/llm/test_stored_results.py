"""Shard maps and quality ledgers that are stored and used again.

All texts below are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from partgraph.llm import quality, sharding


def placed(documents, texts, path, shards=5):
    records = sharding.record_sizes(documents(texts))
    return {row.doc_id: row for row in sharding.shard_records(records, path, shards).collect()}


def test_growth_moves_only_records_of_edited_slots(spark, documents, scratch):
    path = f"{scratch}/maps"
    texts = ["x" * (37 * i % 500) for i in range(3000)]
    first = placed(documents, texts[:2000], path)
    assert {row.map_version for row in first.values()} == {1}
    assert {i: row.shard for i, row in placed(documents, texts[:2000], path).items()} == {i: row.shard for i, row in first.items()}
    assert sharding.latest_map(spark, path)[0] == 1

    old = sharding.latest_map(spark, path)[1]
    grown = placed(documents, texts, path)
    version, edited = sharding.latest_map(spark, path)
    assert version == 2 and {row.map_version for row in grown.values()} == {2}
    moved = {i for i in first if first[i].shard != grown[i].shard}
    assert moved == {i for i in first if old[first[i].virtual_slot] != edited[first[i].virtual_slot]} and len(moved) < 200

    sizes, places = Counter(), Counter()
    for row in grown.values():
        assert row.size == len(texts[row.doc_id]) + sharding.RECORD_OVERHEAD and row.shard == edited[row.virtual_slot]
        sizes[row.shard] += row.size
        places[row.shard, row.slot] += 1
    assert max(sizes.values()) - min(sizes.values()) < 600 and set(places.values()) == {1}
    assert all((shard, slot - 1) in places for shard, slot in places if slot)


def test_one_more_shard_takes_slots_from_all_others(documents, scratch):
    texts = ["x" * (37 * i % 500) for i in range(2000)]
    before, after = placed(documents, texts, f"{scratch}/maps", 4), placed(documents, texts, f"{scratch}/maps", 5)
    sizes = Counter()
    for row in after.values():
        sizes[row.shard] += row.size
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) < 600
    assert sum(before[i].shard != after[i].shard for i in before) < 600


def test_empty_tables_have_no_places(documents, scratch):
    empty = sharding.record_sizes(documents(["x"]).filter(F.lit(False)))
    assert sharding.shard_records(empty, f"{scratch}/maps").count() == 0


def test_ablations_agree_with_policies_that_lack_a_rule(spark, documents, scratch):
    prose = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix potions"
    texts = [prose, "one", None, "$ # " * 20, "a b c d e " * 6, f"{prose}\n{prose}", f"{prose} $ #", "x" * 600, "y" * 900 + " b" * 11]
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {row.doc_id: row for row in quality.document_quality(spark, scratch).collect()}
    got = {(row.policy, row.rule): (row.n_failed, row.n_failed_alone) for row in quality.policy_ablations(spark, scratch).collect()}
    expected = {}
    for policy, rules in quality.POLICIES.items():
        failed = [{rule for rule in rules if row.failures & quality.rule_mask((rule,))} for row in rows.values()]
        for rule in rules:
            if any(rule in own for own in failed):
                expected[policy, rule] = (sum(rule in own for own in failed), failed.count({rule}))
    assert got == expected and len(got) > 4
