"""Queries on what users searched: parts meant, categories, sittings and the
state of the catalogue at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partgraph.operators import audience as au
from partgraph.operators import catalog as cat
from partgraph.operators import search_categories as categories
from partgraph.operators import searches as se
from partgraph.plans.catalog import extract_catalog
from partgraph.plans.sql import CATALOG_CTE, attribute_sql, strict_key_sql
from partgraph.sources import tables
from partgraph.sources import text as tsv


def resolve_part_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue parts that users meant, and the demand that stays unresolved."""
    searched = au.unique_users_per_part_key(tables.search_log(spark, tables_dir)).filter("part_key <> ''")
    return se.resolve_searches(searched.withColumnRenamed("cnt", "users"), extract_catalog(spark, tables_dir))


def fill_search_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category of every search that names none, learned from those that do."""
    return categories.fill_search_categories(tables.search_log(spark, tables_dir))


def search_catalog_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search with the catalogue record that was current on its day."""
    lines = tables.catalog_lines(spark, tables_dir)
    return se.catalog_state(tables.search_log(spark, tables_dir), cat.dated_records(lines, cat.header_line(lines)))


def run_search_catalog_state(log: DataFrame, lines: DataFrame, output: str, quarantine: str, header: str | None = None) -> None:
    """Write the catalogue state of every search as named-field TSV and the
    catalogue lines that are too short to ``quarantine``."""
    header = header if header is not None else cat.header_line(lines)
    tsv.write_tsv(cat.short_lines(lines, header).select("shard", "line", "fields"), quarantine)
    tsv.write_named_tsv(se.catalog_state(log, cat.dated_records(lines, header)), output)


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's searches, split where the user paused for over half an hour."""
    return se.search_sessions(tables.search_log(spark, tables_dir))


RESOLVE_PART_SEARCHES_SQL = f"""
WITH {CATALOG_CTE.strip()},
known AS (SELECT DISTINCT {strict_key_sql('part_number')} AS k FROM catalog),
searched AS (
  SELECT part_key, count(*) AS users FROM (
    SELECT DISTINCT {strict_key_sql('part_number')} AS part_key, coalesce(ct_remote_address, ''), coalesce(ct_user_agent, '')
    FROM search_log) WHERE part_key <> '' GROUP BY part_key
), met AS (
  SELECT part_key, k, CASE WHEN part_key = k THEN 1 WHEN contains(part_key, k) THEN 2 ELSE 3 END AS rule
  FROM searched JOIN known ON k <> '' AND (contains(part_key, k) OR starts_with(k, part_key))
), best AS (
  SELECT * FROM met QUALIFY rank() OVER (PARTITION BY part_key ORDER BY rule, CASE WHEN rule = 2 THEN -length(k) END) = 1
)
SELECT part_key, k AS catalog_key, CASE rule WHEN 1 THEN 'exact' WHEN 2 THEN 'contains' WHEN 3 THEN 'prefix' ELSE 'none' END AS match, users
FROM searched LEFT JOIN best USING (part_key)
"""

SEARCH_CATALOG_STATE_SQL = f"""
WITH {CATALOG_CTE.strip()},
more AS (SELECT len(h) - list_position(list_reverse(h), 'LifecycleStatus') AS p_life,
                len(h) - list_position(list_reverse(h), 'LastUpdated') AS p_upd FROM hdr),
records AS (
  SELECT {strict_key_sql("regexp_replace(f[p_pn + 1], '</?[^>]+>', '', 'g')")} AS part_key, {attribute_sql('f[p_man + 1]')} AS manufacturer,
         {attribute_sql("coalesce(f[p_life + 1], '')")} AS lifecycle_status,
         CASE WHEN regexp_full_match(f[p_upd + 1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(f[p_upd + 1] AS DATE) END AS last_updated, shard, line_no
  FROM framed, more WHERE len(f) > greatest(p_pn, p_cls, p_cat, p_sub, p_man)
), searches AS (
  SELECT DISTINCT search_id, {strict_key_sql('part_number')} AS part_key, CAST(ts AS DATE) AS day FROM search_log
)
SELECT search_id, s.part_key, manufacturer, lifecycle_status, last_updated
FROM searches s LEFT JOIN records r ON r.part_key = s.part_key AND s.part_key <> '' AND last_updated <= day
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY last_updated DESC NULLS LAST, shard DESC, line_no DESC) = 1
"""

SEARCH_SESSIONS_SQL = f"""
WITH searches AS (
  SELECT DISTINCT search_id, ts, coalesce(ct_remote_address, '') AS address, coalesce(ct_user_agent, '') AS agent,
         {strict_key_sql('part_number')} AS part_key
  FROM search_log
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY address, agent ORDER BY ts, search_id) > INTERVAL 30 MINUTE, true) AS new FROM searches
), numbered AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY address, agent ORDER BY ts, search_id) AS session FROM marked
), firsts AS (
  SELECT address, agent, session, part_key, min((ts, search_id)) AS first_search FROM numbered WHERE part_key <> '' GROUP BY ALL
), parts AS (SELECT address, agent, session, list(part_key ORDER BY first_search) AS part_keys FROM firsts GROUP BY ALL)
SELECT address AS ct_remote_address, agent AS ct_user_agent, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS searches,
       coalesce(any_value(part_keys), []) AS part_keys
FROM numbered LEFT JOIN parts USING (address, agent, session) GROUP BY address, agent, session
"""
