"""Catalogue extract cleaning and manufacturer attachment.

The raw extract is a wide tab-separated table whose header lives only on the
first line of its first shard. The header is read once on the driver (one
line), the five needed positions become literal array indexes, and every
data line is then split and cleaned in a single narrow projection: no
shuffle, no per-task header lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgraph.functions.keys import catalog_part_key, clean_attribute, split_fields, strict_key
from partgraph.operators.equivalence import weight_ceiling
from partgraph.schemas import CATALOG_COLUMNS, HEADER_SHARD, SENTINEL

STATUS_FIELD, UPDATED_FIELD = "LifecycleStatus", "LastUpdated"


def header_line(catalog_lines: DataFrame, shard: str = HEADER_SHARD) -> str:
    """Line 0 of the header shard; the filter reaches the Parquet scan."""
    row = (
        catalog_lines.filter((F.col("shard") == F.lit(shard)) & (F.col("line_no") == F.lit(0)))
        .select("line")
        .first()
    )
    if row is None:
        raise ValueError(f"no header line: shard {shard!r} has no line 0")
    return row[0]


def header_positions(header: str, more: tuple[str, ...] = ()) -> dict[str, int]:
    """0-based position of each needed column, and of ``more``: the last header
    field with exactly that name. Fails naming every needed column that is absent."""
    fields = header.split("\t")
    needed = [*(name for name, _ in CATALOG_COLUMNS), *more]
    positions = {}
    for name in needed:
        hits = [i for i, field in enumerate(fields) if field == name]
        if hits:
            positions[name] = hits[-1]
    missing = [name for name in needed if name not in positions]
    if missing:
        raise ValueError(f"catalogue header lacks required column(s): {', '.join(missing)}")
    return positions


def header_positions_frame(catalog_lines: DataFrame, shard: str = HEADER_SHARD) -> DataFrame:
    """(column_name, position) of the needed columns, computed on the header
    row alone; the driver validates the names first."""
    header_positions(header_line(catalog_lines, shard))
    needed = [name for name, _ in CATALOG_COLUMNS]
    header = catalog_lines.filter((F.col("shard") == F.lit(shard)) & (F.col("line_no") == F.lit(0)))
    fields = header.select(F.posexplode(split_fields("line")).alias("position", "column_name"))
    return (
        fields.filter(F.col("column_name").isin(needed))
        .groupBy("column_name")
        .agg(F.max("position").cast("int").alias("position"))
    )


def _framed(lines: DataFrame, header: str, keep_header_row: bool = False) -> DataFrame:
    """Data lines (those not equal to the header, unless kept) with their split fields."""
    if not keep_header_row:
        lines = lines.filter(F.col("line") != F.lit(header))
    return lines.withColumn("_fields", split_fields("line"))


def extract_catalog(lines: DataFrame, header: str, keep_header_row: bool = False) -> DataFrame:
    """Clean five-column catalogue rows from raw extract lines (column ``line``).

    Lines equal to the header are dropped, lines too short to reach every
    needed position are left out (see :func:`short_lines`), and the rest are
    cleaned: the part number by :func:`catalog_part_key`, the attributes by
    quote removal with blanks as ``#####``. Repeated lines stay repeated.
    ``keep_header_row`` keeps header lines as ordinary rows (part number
    ``MFRPARTNUMBER``), as a plain line-by-line extract would.
    """
    positions = header_positions(header)
    widest = max(positions.values())
    framed = _framed(lines, header, keep_header_row).filter(F.size("_fields") > widest)
    return framed.select(*_cleaned_columns(positions))


def _cleaned_columns(positions: dict[str, int]) -> list[Column]:
    out = []
    for name, column in CATALOG_COLUMNS:
        field = F.get(F.col("_fields"), positions[name])
        expr = catalog_part_key(field) if column == "part_number" else clean_attribute(field)
        out.append(expr.alias(column))
    return out


def current_catalog(lines: DataFrame, header: str) -> DataFrame:
    """One record per (part_number, manufacturer), taken from its newest line.

    ``last_updated`` decides, then shard and line number; text that isn't a
    real date counts as older than any. Lines too short for the status or the
    date have them empty. The newest line is found by a partial aggregate, so
    a part repeated on very many lines never gathers in one task.
    """
    kept = ["ihs_class", "ihs_category", "sub_category", "lifecycle_status", "last_updated"]
    newest = F.max(F.struct("last_updated", "shard", "line_no", *kept[:-1])).alias("_newest")
    return dated_records(lines, header).groupBy("part_number", "manufacturer").agg(newest).select(
        "part_number", "manufacturer", *[F.col(f"_newest.{name}") for name in kept]
    )


def dated_records(lines: DataFrame, header: str) -> DataFrame:
    """The cleaned record of every line, with its lifecycle status, the date of
    its last update, and where it stands. Text that isn't a real date gives none."""
    positions = header_positions(header, (STATUS_FIELD, UPDATED_FIELD))
    widest = max(header_positions(header).values())
    status, updated = (F.get(F.col("_fields"), positions[name]) for name in (STATUS_FIELD, UPDATED_FIELD))
    date = F.when(F.rlike(updated, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.try_to_date(updated, "yyyy-MM-dd"))
    return _framed(lines, header).filter(F.size("_fields") > widest).select(
        *_cleaned_columns(positions), clean_attribute(status).alias("lifecycle_status"), date.alias("last_updated"),
        "shard", "line_no",
    )


def short_lines(lines: DataFrame, header: str) -> DataFrame:
    """Quarantine: data lines whose field count does not exceed the largest
    needed position, with that count in ``fields``."""
    widest = max(header_positions(header).values())
    framed = _framed(lines, header).withColumn("fields", F.size("_fields").cast("int"))
    return framed.filter(F.col("fields") <= F.lit(widest)).drop("_fields")


def catalog_manufacturers(catalog: DataFrame) -> DataFrame:
    """Distinct (part_number, manufacturer); '#####' is an ordinary value."""
    return catalog.select("part_number", "manufacturer").distinct()


def multi_source_parts(catalog: DataFrame) -> DataFrame:
    """Part numbers with two or more distinct manufacturer values."""
    return (
        catalog_manufacturers(catalog)
        .groupBy("part_number")
        .agg(F.count("*").alias("manufacturers"))
        .filter(F.col("manufacturers") >= 2)
    )


def manufacturer_conflicts(catalog: DataFrame) -> DataFrame:
    """Strict keys whose catalogue spellings do not all name the same manufacturers.

    With ``spellings`` S, ``manufacturers`` M and distinct (spelling,
    manufacturer) ``combinations`` C of one strict key, every spelling names
    the same manufacturers exactly when C = S * M, so a key conflicts when
    S >= 2 and C < S * M. Verbatim and strict-key manufacturer lookups give
    such keys different manufacturers. Only counts are aggregated, so a key
    with very many rows is still combined partially on every task.
    """
    triples = catalog.select(
        strict_key("part_number").alias("part_key"), "part_number", "manufacturer"
    ).distinct()
    spellings, manufacturers, combinations = F.col("spellings"), F.col("manufacturers"), F.col("combinations")
    return (
        triples.groupBy("part_key")
        .agg(
            F.count_distinct("part_number").alias("spellings"),
            F.count_distinct("manufacturer").alias("manufacturers"),
            F.count("*").alias("combinations"),
        )
        .filter((spellings >= 2) & (combinations < spellings * manufacturers))
    )


def key_mismatches(catalog: DataFrame) -> DataFrame:
    """Distinct cleaned part numbers that differ from their strict key."""
    parts = catalog.select("part_number").distinct()
    return parts.withColumn("part_key", strict_key("part_number")).filter(
        F.col("part_number") != F.col("part_key")
    )


def _key_column(df: DataFrame, key_col: int | str | None) -> str:
    if key_col is None:
        raise ValueError("parameter 'key_col' is required")
    if isinstance(key_col, int):
        return df.columns[key_col]
    return key_col


def attach_manufacturer(
    pairs: DataFrame,
    catalog: DataFrame,
    key_col: int | str | None,
    out_col: str,
    th_wt: int | None,
    normalize_catalog_key: bool = False,
) -> DataFrame:
    """Apply the weight ceiling, then emit one row per distinct manufacturer
    of the key part (``#####`` when the catalogue has none).

    ``key_col`` is a column name or a 0-based position. The catalogue part
    number is matched verbatim unless ``normalize_catalog_key`` asks for its
    strict key. The lookup side is de-duplicated first, so the fan-out is the
    number of distinct manufacturers, never the number of catalogue lines.
    """
    key = _key_column(pairs, key_col)
    kept = weight_ceiling(pairs, th_wt)
    catalog_key = strict_key("part_number") if normalize_catalog_key else F.col("part_number")
    manufacturers = catalog.select(
        catalog_key.alias("_part"), F.col("manufacturer").alias("_manu")
    ).distinct()
    joined = kept.join(manufacturers, F.col(key) == F.col("_part"), "left")
    return joined.select(
        *[F.col(c) for c in kept.columns], F.coalesce(F.col("_manu"), F.lit(SENTINEL)).alias(out_col)
    )
