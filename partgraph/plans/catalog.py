"""Catalogue queries over the ``catalog_lines`` table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partgraph.operators import catalog as cat
from partgraph.plans.sql import CATALOG_CTE, CURRENT_CATALOG
from partgraph.sources import tables
from partgraph.sources import text as tsv


def cleaned_catalog(lines: DataFrame) -> DataFrame:
    """The clean five-column catalogue of a ``catalog_lines`` frame."""
    return cat.extract_catalog(lines, cat.header_line(lines))


def extract_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean five-column catalogue rows from the raw extract lines."""
    return cleaned_catalog(tables.catalog_lines(spark, tables_dir))


def catalog_header_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the five needed columns sit in the header of the first shard."""
    return cat.header_positions_frame(tables.catalog_lines(spark, tables_dir))


def catalog_short_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of data lines too short to reach every needed column."""
    lines = tables.catalog_lines(spark, tables_dir)
    return cat.short_lines(lines, cat.header_line(lines)).select("shard", "line_no", "line", "fields")


def catalog_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct manufacturers of each cleaned catalogue part number."""
    return cat.catalog_manufacturers(extract_catalog(spark, tables_dir))


def multi_source_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part numbers offered by two or more manufacturers."""
    return cat.multi_source_parts(extract_catalog(spark, tables_dir))


def catalog_key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned part numbers the strict-key lookups can never match."""
    return cat.key_mismatches(extract_catalog(spark, tables_dir))


def catalog_manufacturer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict part keys whose catalogue spellings name different manufacturers."""
    return cat.manufacturer_conflicts(extract_catalog(spark, tables_dir))


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest record of every part number and manufacturer, with its lifecycle status."""
    lines = tables.catalog_lines(spark, tables_dir)
    return cat.current_catalog(lines, cat.header_line(lines))


def run_current_catalog(lines: DataFrame, output: str, quarantine: str | None = None, header: str | None = None) -> None:
    """Write the current catalogue as named-field TSV, short lines to ``quarantine`` if given."""
    header = header if header is not None else cat.header_line(lines)
    if quarantine:
        tsv.write_tsv(cat.short_lines(lines, header).select("shard", "line", "fields"), quarantine)
    tsv.write_named_tsv(cat.current_catalog(lines, header), output)


def run_extract_catalog(lines: DataFrame, header: str, output: str, quarantine: str | None = None) -> None:
    """Write the clean catalogue as bzip2 named-field TSV (header in the
    ``_header`` side-car), short lines to ``quarantine`` if given."""
    if quarantine:
        tsv.write_tsv(cat.short_lines(lines, header).select("shard", "line", "fields"), quarantine)
    tsv.write_named_tsv(cat.extract_catalog(lines, header), output, compression="bzip2")


EXTRACT_CATALOG_SQL = f"WITH {CATALOG_CTE.strip()} SELECT * FROM catalog"

CATALOG_HEADER_POSITIONS_SQL = """
WITH h AS (SELECT string_split(line, chr(9)) AS f FROM catalog_lines
           WHERE shard = 'part-r-00000.gz' AND line_no = 0),
e AS (SELECT unnest(f) AS column_name, unnest(range(len(f))) AS position FROM h)
SELECT column_name, CAST(max(position) AS INTEGER) AS position FROM e
WHERE column_name IN ('MfrPartNumber', 'IhsClass', 'IhsCategory', 'SubCategory', 'Manufacturer')
GROUP BY column_name
"""

CATALOG_SHORT_LINES_SQL = f"""
WITH {CATALOG_CTE.strip()}
SELECT shard, line_no, line, CAST(len(f) AS INTEGER) AS fields FROM framed
WHERE len(f) <= greatest(p_pn, p_cls, p_cat, p_sub, p_man)
"""

CATALOG_MANUFACTURERS_SQL = f"WITH {CATALOG_CTE.strip()} SELECT DISTINCT part_number, manufacturer FROM catalog"

MULTI_SOURCE_PARTS_SQL = f"""
WITH {CATALOG_CTE.strip()}
SELECT part_number, count(DISTINCT manufacturer) AS manufacturers FROM catalog
GROUP BY part_number HAVING count(DISTINCT manufacturer) >= 2
"""

CATALOG_MANUFACTURER_CONFLICTS_SQL = f"""
WITH {CATALOG_CTE.strip()},
triples AS (
  SELECT DISTINCT upper(regexp_replace(part_number, '[^A-Za-z0-9]', '', 'g')) AS part_key, part_number, manufacturer
  FROM catalog
)
SELECT part_key, count(DISTINCT part_number) AS spellings, count(DISTINCT manufacturer) AS manufacturers,
       count(*) AS combinations
FROM triples GROUP BY part_key
HAVING count(DISTINCT part_number) >= 2
   AND count(*) < count(DISTINCT part_number) * count(DISTINCT manufacturer)
"""

CATALOG_KEY_MISMATCHES_SQL = f"""
WITH {CATALOG_CTE.strip()}
SELECT DISTINCT part_number, upper(regexp_replace(part_number, '[^A-Za-z0-9]', '', 'g')) AS part_key
FROM catalog WHERE part_number <> upper(regexp_replace(part_number, '[^A-Za-z0-9]', '', 'g'))
"""

CURRENT_CATALOG_SQL = CURRENT_CATALOG
