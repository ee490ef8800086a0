"""Shards of near-equal bytes through a fixed number of virtual slots.

A record's slot depends on its id alone and never changes. A small versioned
map sends each slot to a shard. To rebalance, or to add shards, the map is
edited: only the records of the slots that were moved change place. Every run
starts from the latest stored map and stores the edited one as the next version.

The map has one row for each of ``SLOTS`` slots whatever the size of the
data, so the driver may hold and edit it, and it may be broadcast.

Defined results: a null text has no bytes; a record without an id is placed
by its text's checksum; repeated rows share a slot and get places next to one
another; an empty table gives no rows and an even map.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partgraph.session import shared_dir
from partgraph.sources.tables import read_table

SLOTS = 4096
SHARDS = 24
RECORD_OVERHEAD = 8
MAP_SCHEMA = "version int, slot int, shard int, first_place long"


def record_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every record."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sized.withColumn("virtual_slot", slot_of(F.coalesce("doc_id", "text_crc32")))


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """slot -> (bytes, rows), at most ``SLOTS`` entries."""
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return {row["virtual_slot"]: (row["bytes"], row["rows"]) for row in loads.collect()}


def even_map(shards: int) -> list[int]:
    """The first version of a map: slots are dealt in turn. The position is the slot."""
    return [slot % shards for slot in range(SLOTS)]


def rebalanced(slot_map: list[int], slot_bytes: dict[int, int], shards: int) -> list[int]:
    """The next version of a map: move slots from the fullest shard to the
    emptiest for as long as a move brings the two closer together. Shards that
    the old map does not know yet start out empty."""
    edited = list(slot_map)
    members: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(edited):
        members[shard].add(slot)
    totals = [sum(slot_bytes.get(slot, 0) for slot in own) for own in members]
    while True:
        fullest, emptiest = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[fullest] - totals[emptiest]
        movable = [slot for slot in members[fullest] if 0 < slot_bytes.get(slot, 0) < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        members[fullest].remove(slot)
        members[emptiest].add(slot)
        totals[fullest] -= slot_bytes[slot]
        totals[emptiest] += slot_bytes[slot]
        edited[slot] = emptiest


def map_table(spark: SparkSession, slot_map: list[int], slot_rows: dict[int, int], version: int) -> DataFrame:
    """A map as a table: for each slot its shard and the place within the shard
    where its records begin."""
    begins: dict[int, int] = {}
    rows = []
    for slot, shard in enumerate(slot_map):
        rows.append((version, slot, shard, begins.get(shard, 0)))
        begins[shard] = begins.get(shard, 0) + slot_rows.get(slot, 0)
    return spark.createDataFrame(rows, MAP_SCHEMA)


def latest_map(spark: SparkSession, path: str) -> tuple[int, list[int]] | None:
    """The newest stored version and its map; none if nothing is stored yet."""
    try:
        stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = stored.agg(F.max("version")).first()[0]
    if version is None:
        return None
    # Two runs at a time may have stored the same version; one shard counts for each slot.
    slots = stored.filter(F.col("version") == version).groupBy("slot").agg(F.min("shard").alias("shard")).orderBy("slot").collect()
    if len(slots) != SLOTS:
        raise ValueError(f"version {version} of the shard map in {path} has {len(slots)} of {SLOTS} slots")
    return version, [row["shard"] for row in slots]


def store_map(table: DataFrame, path: str) -> None:
    """Append a version to the stored maps; earlier versions stay readable."""
    table.select("slot", "shard", "version").coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def place_records(records: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, without
    gaps from 0. Places are counted within a virtual slot and moved by the
    slot's offset, so that no task ever holds a whole shard."""
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("place", F.row_number().over(order) - 1)
    lookup = table.select(F.col("slot").alias("virtual_slot"), "shard", "first_place", F.col("version").alias("map_version"))
    return numbered.join(F.broadcast(lookup), "virtual_slot").withColumn("slot", F.col("first_place") + F.col("place"))


def shard_records(records: DataFrame, maps_path: str, shards: int = SHARDS) -> DataFrame:
    """Place records by the latest stored map, edited so that the shards' bytes
    are near equal. A map that had to be edited is stored as the next version."""
    spark = records.sparkSession
    loads = slot_loads(records)
    version, old = latest_map(spark, maps_path) or (0, None)
    edited = rebalanced(old or even_map(shards), {slot: load[0] for slot, load in loads.items()}, shards)
    if edited != old:
        version += 1
    table = map_table(spark, edited, {slot: load[1] for slot, load in loads.items()}, version)
    if edited != old:
        store_map(table, maps_path)
    return place_records(records, table)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of near-equal bytes. Each
    folder of tables has its own maps in the shared folder."""
    records = record_sizes(read_table(spark, tables_dir, "documents"))
    maps_path = f"{shared_dir(spark)}/partgraph-shard-maps-{sha256(tables_dir.encode()).hexdigest()[:16]}"
    return shard_records(records, maps_path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )
