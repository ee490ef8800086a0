"""Jobs on searches and on the part network that no SQL states, and worked
examples of those it does. All searches, parts and links are made up."""

from __future__ import annotations

import datetime
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from partgraph.operators.centrality import central_nodes
from partgraph.operators.search_categories import fill_search_categories
from partgraph.operators.searches import resolve_searches, search_sessions
from partgraph.plans.catalog import catalog_short_lines, current_catalog, run_current_catalog
from partgraph.plans.searches import run_search_catalog_state
from partgraph.sources import tables


def test_hidden_categories_are_found_again(spark, data_root):
    log = tables.search_log(spark, os.path.join(data_root, "sf0.1"))
    hidden = F.xxhash64("search_id") % 10 == 0
    known = log.filter(hidden & (F.col("category") != "")).select("search_id", F.col("category").alias("truth")).distinct()
    filled = fill_search_categories(log.withColumn("category", F.when(~hidden, F.col("category"))))
    assert filled.filter("category IS NULL OR category = ''").isEmpty()
    assert filled.join(known, "search_id").agg(F.avg((F.col("category") == F.col("truth")).cast("int"))).first()[0] > 0.85


def test_without_any_category_there_is_nothing_to_learn(spark):
    log = spark.createDataFrame([(1, "LM317", None), (2, "LM317", "")], "search_id long, part_number string, category string")
    assert fill_search_categories(log).collect() == []


def test_searches_resolve_by_the_first_rule_that_finds_anything(spark):
    catalog = spark.createDataFrame([(part,) for part in ("LM317", "LM-317", "LM317T", "NE555", "AB1", "AB2", "X")], "part_number string")
    searched = [("LM317", 5), ("BUYLM317TNOW", 4), ("LM3", 3), ("ZZAB1AB2", 2), ("Q" * 70, 1), ("QX", 1)]
    found = resolve_searches(spark.createDataFrame(searched, "part_key string, users long"), catalog).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("LM317", "LM317", "exact", 5), ("BUYLM317TNOW", "LM317T", "contains", 4), ("LM3", "LM317", "prefix", 3), ("LM3", "LM317T", "prefix", 3),
        ("ZZAB1AB2", "AB1", "contains", 2), ("ZZAB1AB2", "AB2", "contains", 2), ("Q" * 70, None, "none", 1), ("QX", "X", "contains", 1),
    ], key=str)


def test_a_pause_of_exactly_half_an_hour_stays_in_the_sitting(spark):
    start = datetime.datetime(2013, 5, 1, 12, 1)
    minutes = [0, 30, 60, 91, 92]
    rows = [(number, start + datetime.timedelta(minutes=minute), f"P{number % 3}", "a", None) for number, minute in enumerate(minutes)]
    log = spark.createDataFrame(rows + rows[:1], "search_id long, ts timestamp, part_number string, ct_remote_address string, ct_user_agent string")
    found = sorted((row.started_at, row.searches, row.part_keys) for row in search_sessions(log).collect())
    assert [(searches, parts) for _, searches, parts in found] == [(3, ["P0", "P1", "P2"]), (2, ["P0", "P1"])]


def test_central_nodes_solve_the_equations(spark):
    chosen = random.Random(6)
    links = {(chosen.randint(0, 30), chosen.randint(0, 45)): chosen.randint(1, 9) for _ in range(150)}
    links = {(a, b): weight for (a, b), weight in links.items() if a != b}
    nodes = sorted({node for link in links for node in link})
    place, n = {node: number for number, node in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for (a, b), weight in links.items():
        moves[place[b], place[a]] = weight
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.where(sums > 0, sums, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = central_nodes(spark.createDataFrame([(a, b, weight) for (a, b), weight in links.items()], "source long, target long, weight int"))
    scores = {row.node: row.score for row in found.collect()}
    assert scores.keys() == set(nodes) and abs(sum(scores.values()) - 1) < 1e-9
    assert max(abs(scores[node] / exact[place[node]] - 1) for node in nodes) < 0.01


def test_central_nodes_are_numbered_for_the_rounds(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "a", 1), ("c", "b", 2)]
    found = central_nodes(spark.createDataFrame(links, "source string, target string, weight int"))
    numbers = {name: number for number, name in enumerate("abc")}
    same = central_nodes(spark.createDataFrame([(numbers[a], numbers[b], w) for a, b, w in links], "source long, target long, weight int"))
    scores = dict(map(tuple, same.collect()))
    assert {numbers[row.node]: row.score for row in found.collect()} == pytest.approx(scores)
    # Only the last join, after all rounds, meets the names.
    assert re.search(r"ExistingRDD\[node#\d+L,", found._jdf.queryExecution().executedPlan().toString())


def test_short_catalogue_lines_are_set_aside(spark, sf001, scratch):
    log, lines = tables.search_log(spark, sf001), tables.catalog_lines(spark, sf001)
    run_search_catalog_state(log, lines, f"{scratch}/state", f"{scratch}/short")
    assert spark.read.text(f"{scratch}/short").count() > 0
    assert spark.read.text(f"{scratch}/state").count() >= log.select("search_id").distinct().count()


def test_the_current_catalogue_is_written_without_short_lines(spark, sf001, scratch):
    run_current_catalog(tables.catalog_lines(spark, sf001), f"{scratch}/current", f"{scratch}/short")
    assert spark.read.text(f"{scratch}/current").count() == current_catalog(spark, sf001).count()
    assert spark.read.text(f"{scratch}/short").count() == catalog_short_lines(spark, sf001).count() > 0
