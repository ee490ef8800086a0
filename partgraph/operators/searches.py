"""What users of the parts search meant, when they searched it and what the
catalogue said then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partgraph.functions.keys import strict_key
from partgraph.functions.time import utc_date
from partgraph.session import shared_dir

SESSION_GAP_MINUTES = 30


def _half_length(length: Column) -> Column:
    """The greatest power of two that is no longer than ``length``."""
    return F.pow(F.lit(2), F.floor(F.log2(length))).cast("int")


def _contained_keys(searched: DataFrame, known: DataFrame) -> DataFrame:
    """(part_key, catalog_key): the longest catalogue keys inside each searched key.

    Every catalogue key is found by its beginning of 1, 2, 4, 8 ... characters, at
    least half of it. A searched key of n characters has about n log n pieces of
    these lengths, and only those that begin some catalogue key are tried at full
    length. Both steps are joins on equal text, so no key meets more than its own
    pieces."""
    n = F.length("part_key")
    starts = known.select(F.substring("catalog_key", F.lit(1), _half_length(F.length("catalog_key"))).alias("piece")).distinct()
    places = searched.select("part_key", F.explode(F.sequence(F.lit(1), n)).alias("at"))
    pieces = places.select("part_key", "at", F.explode(F.sequence(F.lit(0), F.floor(F.log2(n - F.col("at") + 1)).cast("int"))).alias("doubled")).select(
        "part_key", "at", F.pow(F.lit(2), "doubled").cast("int").alias("half")
    )
    begun = pieces.withColumn("piece", F.substring("part_key", F.col("at"), F.col("half"))).join(starts.hint("rebalance"), "piece", "left_semi")
    longest = F.least(2 * F.col("half") - 1, n - F.col("at") + 1)
    tried = begun.select("part_key", "at", F.explode(F.sequence(F.col("half"), longest)).alias("length")).select(
        "part_key", F.substring("part_key", F.col("at"), F.col("length")).alias("catalog_key")
    ).distinct()
    found = tried.join(known.hint("rebalance"), "catalog_key")
    order = Window.partitionBy("part_key").orderBy(F.desc(F.length("catalog_key")))
    return found.withColumn("place", F.rank().over(order)).filter("place = 1").select("part_key", "catalog_key")


def _continued_keys(searched: DataFrame, known: DataFrame) -> DataFrame:
    """(part_key, catalog_key): the catalogue keys that start with each searched key."""
    starts = known.select("catalog_key", F.explode(F.sequence(F.lit(1), F.length("catalog_key") - 1)).alias("length")).select(
        "catalog_key", F.substring("catalog_key", F.lit(1), F.col("length")).alias("part_key")
    ).filter("part_key <> ''")
    return starts.join(searched.hint("rebalance"), "part_key").select("part_key", "catalog_key")


def resolve_searches(searched: DataFrame, catalog: DataFrame) -> DataFrame:
    """(part_key, catalog_key, match, users): the catalogue parts that searched
    keys mean.

    ``searched`` has distinct, non-empty (part_key, users). The first rule that
    finds anything decides: the ``exact`` key, the longest key that the searched
    one ``contains``, all keys that it is a ``prefix`` of. Otherwise ``match`` is
    ``none``. Each rule only sees what the ones before it left."""
    shared_dir(searched.sparkSession)
    known = catalog.select(strict_key("part_number").alias("catalog_key")).filter("catalog_key <> ''").distinct()
    keys = searched.select("part_key")
    exact = keys.join(known, F.col("part_key") == F.col("catalog_key"))
    unknown = keys.join(exact, "part_key", "left_anti")
    contained = _contained_keys(unknown, known).checkpoint(eager=True)
    continued = _continued_keys(unknown.join(contained, "part_key", "left_anti"), known)
    found = exact.withColumn("match", F.lit("exact")).unionByName(contained.withColumn("match", F.lit("contains"))).unionByName(
        continued.withColumn("match", F.lit("prefix"))
    )
    return searched.join(found, "part_key", "left").select(
        "part_key", "catalog_key", F.coalesce("match", F.lit("none")).alias("match"), "users"
    )


def catalog_state(log: DataFrame, records: DataFrame) -> DataFrame:
    """(search_id, part_key, manufacturer, lifecycle_status, last_updated): every
    search with the newest catalogue record of its part that isn't dated later.

    ``records`` are dated catalogue records. A part keeps one record for each
    date, the last by shard and line, so its history is bounded by the calendar
    and travels to the searches as one row."""
    searches = log.dropDuplicates(["search_id"]).select("search_id", strict_key("part_number").alias("part_key"), utc_date("ts").alias("day"))
    state = F.struct("manufacturer", "lifecycle_status")
    daily = records.filter("last_updated IS NOT NULL").groupBy(strict_key("part_number").alias("part_key"), "last_updated").agg(
        F.max(F.struct("shard", "line_no", state.alias("state")))["state"].alias("state")
    )
    histories = daily.filter("part_key <> ''").groupBy("part_key").agg(F.collect_list(F.struct("last_updated", "state")).alias("history"))
    past = F.filter("history", lambda record: record["last_updated"] <= F.col("day"))
    current = searches.join(histories.hint("rebalance"), "part_key", "left").withColumn("current", F.array_max(past))
    return current.select(
        "search_id", "part_key", "current.state.manufacturer", "current.state.lifecycle_status", "current.last_updated"
    )


def search_sessions(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per sitting: a user's searches with no more than ``gap_minutes``
    between two of them, and the part keys searched, in order of first search.

    Searches in one slot of ``gap_minutes`` always belong together. They are
    summed up first, so that the search for gaps sees a user's slots, which the
    calendar bounds, and not each search of a crawler."""
    gap = gap_minutes * 60_000_000
    user = ["ct_remote_address", "ct_user_agent"]
    searches = log.dropDuplicates(["search_id"]).select(
        *[F.coalesce(name, F.lit("")).alias(name) for name in user], F.unix_micros("ts").alias("at"), "search_id",
        strict_key("part_number").alias("part_key"),
    ).withColumn("slot", F.floor(F.col("at") / gap))
    slots = searches.groupBy(*user, "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy(*user).orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    begun = F.last(F.when(F.col("new"), F.col("first")), ignorenulls=True).over(in_order)
    placed = slots.withColumn("new", starts).withColumn("session", begun)
    sessions = placed.groupBy(*user, "session").agg(F.max("last").alias("ended"), F.sum("n").alias("searches"))
    first_search = searches.filter("part_key <> ''").groupBy(*user, "slot", "part_key").agg(F.min(F.struct("at", "search_id")).alias("first_search"))
    parts = first_search.join(placed.select(*user, "slot", "session"), [*user, "slot"]).groupBy(*user, "session", "part_key").agg(
        F.min("first_search").alias("first_search")
    ).groupBy(*user, "session").agg(F.sort_array(F.collect_list(F.struct("first_search", "part_key")))["part_key"].alias("part_keys"))
    return sessions.join(parts, [*user, "session"], "left").select(
        *user, F.timestamp_micros("session").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "searches",
        F.coalesce("part_keys", F.array().cast("array<string>")).alias("part_keys"),
    )
