"""Streaming and incremental jobs: restarts, late records and re-delivered copies.

The search records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from partgraph import schemas
from partgraph.operators import audience as au
from partgraph.streaming import popular, refresh
from partgraph.streaming.updates import SNAPSHOT_EVERY, current_counts, write_update

CAT = schemas.DEFAULT_CATEGORY


def record(i, day, part, user, category=CAT, late_days=0, agent="A"):
    ts = dt.datetime(2013, 1, day, 12, 0, 0)
    received = ts + dt.timedelta(days=late_days, minutes=1)
    return (i, ts, received, part, category, user, agent)


FIRST = [
    record(1, 1, "ab-1", "10.0.0.1"),
    record(2, 1, "ab-1", "10.0.0.2"),
    record(2, 1, "ab-1", "10.0.0.2"),
    record(3, 2, "cd2", "10.0.0.1", category=None),
]
SECOND = [
    record(4, 3, "ab-1", "10.0.0.1"),
    record(5, 1, "cd2", "10.0.0.3", late_days=30),
    record(6, 4, None, None, agent=None),
    record(7, 4, "ab-1", "10.0.0.4", category="microcontrollers and processors"),
]


def land(spark, folder, chunk, rows, order):
    path = os.path.join(folder, f"chunk={chunk}")
    spark.createDataFrame(rows, schemas.SEARCH_LOG).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + 10 * order
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_batch_by_batch_is_idempotent_and_resumes(spark, scratch):
    log = spark.createDataFrame(FIRST + SECOND, schemas.SEARCH_LOG)
    expected = counter(au.unique_users_per_part(log, None))
    one_by_one = os.path.join(scratch, "one")
    dates = refresh.batch_dates(log)
    for day in dates[:2]:
        refresh.refresh_unique_users(spark, log, one_by_one, dates=[day])
    refresh.refresh_unique_users(spark, log, one_by_one, dates=[dates[1]])
    assert refresh.committed_dates(spark, one_by_one) == dates[:2]
    resumed = refresh.refresh_unique_users(spark, log, one_by_one)
    assert resumed == dates[2:]
    assert counter(refresh.stored_counts(spark, one_by_one)) == expected
    refresh.refresh_unique_users(spark, log, one_by_one, dates=[dates[0]])
    assert counter(refresh.stored_counts(spark, one_by_one)) == expected
    at_once = os.path.join(scratch, "all")
    refresh.refresh_unique_users(spark, log, at_once)
    assert counter(refresh.stored_counts(spark, at_once)) == expected
    pairs_one = counter(spark.read.parquet(f"{one_by_one}/pairs"))
    pairs_all = counter(spark.read.parquet(f"{at_once}/pairs"))
    assert pairs_one == pairs_all


def test_refresh_picks_up_late_records_and_late_days(spark, scratch):
    store = os.path.join(scratch, "store")
    first = [record(1, 2, "p", "u1"), record(2, 2, "p", "u2"), record(3, 5, "p", "u3")]
    refresh.refresh_unique_users(spark, spark.createDataFrame(first, schemas.SEARCH_LOG), store)
    assert refresh.stored_counts(spark, store).first().cnt == 3
    later = [record(4, 2, "p", "u4"), record(5, 1, "p", "u5"), record(6, 1, "p", "u3")]
    log = spark.createDataFrame(first + later, schemas.SEARCH_LOG)
    assert [d.day for d in refresh.refresh_unique_users(spark, log, store)] == [1, 2]
    assert refresh.stored_counts(spark, store).first().cnt == 5
    assert refresh.refresh_unique_users(spark, log, store) == []


def test_refresh_counts_each_user_once_across_batches(spark, scratch):
    rows = [record(1, 1, "p", "u1"), record(2, 2, "p", "u1"), record(3, 3, "p", "u2")]
    log = spark.createDataFrame(rows, schemas.SEARCH_LOG)
    store = os.path.join(scratch, "store")
    for day in refresh.batch_dates(log):
        refresh.refresh_unique_users(spark, log, store, dates=[day])
        current = {r.part_number: r.cnt for r in refresh.stored_counts(spark, store).collect()}
        assert current["p"] == {1: 1, 2: 1, 3: 2}[day.day]
    assert refresh.stored_counts(spark, store).filter(F.col("part_number") == "p").first().cnt == 2


def test_a_batch_stores_only_the_parts_it_changes(spark, scratch):
    rows = [record(1, 1, "p", "u1"), record(2, 1, "q", "u1"), record(3, 2, "p", "u1"), record(4, 2, "q", "u2")]
    log, store = spark.createDataFrame(rows, schemas.SEARCH_LOG), os.path.join(scratch, "store")
    for day in refresh.batch_dates(log):
        refresh.refresh_unique_users(spark, log, store, dates=[day])
    assert counter(spark.read.parquet(f"{store}/counts/batch=1")) == Counter([("q", 2)])


def test_a_refresh_stopped_before_its_commit_repeats_the_same_update(spark, scratch):
    rows = [record(1, 1, "p", "u1"), record(2, 2, "p", "u2"), record(3, 2, "q", "u2")]
    log, store = spark.createDataFrame(rows, schemas.SEARCH_LOG), os.path.join(scratch, "store")
    first, second = refresh.batch_dates(log)
    refresh.refresh_unique_users(spark, log, store, dates=[first])
    done = spark.read.parquet(f"{store}/commits").checkpoint(eager=True)
    refresh.refresh_unique_users(spark, log, store, dates=[second])
    # Take the second commit back, as if the job had stopped just before it.
    done.write.mode("overwrite").parquet(f"{store}/commits")
    assert refresh.refresh_unique_users(spark, log, store) == [second]
    assert counter(spark.read.parquet(f"{store}/counts/batch=1")) == Counter([("p", 2), ("q", 1)])
    assert counter(refresh.stored_counts(spark, store)) == Counter([("p", 2), ("q", 1)])


def test_counts_survive_snapshots_and_an_unfinished_one(spark, scratch):
    table, expected = os.path.join(scratch, "counts"), {}
    for number in range(2 * SNAPSHOT_EVERY + 2):
        expected[number % 40] = number
        changed = spark.createDataFrame([(number % 40, number)], "part long, cnt long").coalesce(1)
        write_update(changed, table, number, ["part"])
    assert counter(current_counts(spark, table, ["part"])) == Counter(expected.items())
    last = f"{table}/batch={2 * SNAPSHOT_EVERY}"
    spark.createDataFrame([], "part long, cnt long").write.mode("overwrite").parquet(last)
    expected[24] = 24
    assert counter(current_counts(spark, table, ["part"])) == Counter(expected.items())


def alerts_one_by_one(rows, parts, days):
    """Every user's searches in order of arrival, as the rule for alerts reads."""
    found, span, by_user = Counter(), dt.timedelta(days=days), defaultdict(set)
    for _, _, received, part, _, address, agent in rows:
        key = "".join(c for c in part or "" if c.isalnum()).upper()
        if key:
            by_user[address or "", agent or ""].add((received, key))
    for user, searches in by_user.items():
        last = None
        for at in sorted({received for received, _ in searches}):
            count = len({part for received, part in searches if at - span < received <= at})
            if count >= parts and (last is None or at >= last + span):
                found[(*user, at, count)] += 1
                last = at
    return found


def test_sketches_merge_though_some_tasks_have_none(spark):
    sketch = popular.search_sketch(spark.createDataFrame([("a-1",), ("A1",), (None,)], "part_number string")).checkpoint(eager=True)
    found = popular.frequent_parts(popular.merged(sketch.unionByName(sketch.filter("searches < 0"))))
    assert counter(found) == Counter([("A1", 2)])
