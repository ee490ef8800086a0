"""Building blocks of the DuckDB SQL that states what each query returns.

The plans state, next to each query, a DuckDB query over the input tables
(registered as views under their table names) that returns the same rows.
These fragments keep the shared definitions in one place.
"""

from __future__ import annotations

CATEGORY = "Microcontrollers and Processors"


def strict_key_sql(expr: str) -> str:
    """Strict part key in DuckDB: ASCII letters and digits, upper-cased."""
    return f"upper(regexp_replace(coalesce({expr}, ''), '[^A-Za-z0-9]', '', 'g'))"


def _last_position(name: str) -> str:
    return f"len(h) - list_position(list_reverse(h), '{name}')"


def attribute_sql(field: str) -> str:
    """Catalogue attribute in DuckDB: quotes removed, blank becomes '#####'."""
    return f"CASE WHEN replace({field}, '\"', '') = '' THEN '#####' ELSE replace({field}, '\"', '') END"


def catalog_key_sql(field: str) -> str:
    """Catalogue part number in DuckDB: white space and hyphens, tags and
    quotes removed, upper-cased, control characters trimmed."""
    return (
        f"regexp_replace(upper(replace(regexp_replace(regexp_replace({field}, "
        "'[ \\t\\n\\x0B\\f\\r-]', '', 'g'), '</?[^>]+>', '', 'g'), '\"', '')), "
        "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    )


_attribute = attribute_sql


# The cleaned catalogue, as a CTE body: header from line 0 of the first
# shard, last position of each needed name, short and header lines dropped.
CATALOG_CTE = f"""
hdr AS (
  SELECT line AS header, string_split(line, chr(9)) AS h
  FROM catalog_lines WHERE shard = 'part-r-00000.gz' AND line_no = 0
), pos AS (
  SELECT header,
         {_last_position('MfrPartNumber')} AS p_pn,
         {_last_position('IhsClass')} AS p_cls,
         {_last_position('IhsCategory')} AS p_cat,
         {_last_position('SubCategory')} AS p_sub,
         {_last_position('Manufacturer')} AS p_man
  FROM hdr
), framed AS (
  SELECT l.shard, l.line_no, l.line, string_split(l.line, chr(9)) AS f, pos.*
  FROM catalog_lines l, pos WHERE l.line <> pos.header
), catalog AS (
  SELECT
    {catalog_key_sql('f[p_pn + 1]')} AS part_number,
    {_attribute('f[p_cls + 1]')} AS ihs_class,
    {_attribute('f[p_cat + 1]')} AS ihs_category,
    {_attribute('f[p_sub + 1]')} AS sub_category,
    {_attribute('f[p_man + 1]')} AS manufacturer
  FROM framed WHERE len(f) > greatest(p_pn, p_cls, p_cat, p_sub, p_man)
)"""


# The newest record per part number and manufacturer.
CURRENT_CATALOG = f"""
WITH {CATALOG_CTE.strip()},
more AS (SELECT {_last_position('LifecycleStatus')} AS p_life, {_last_position('LastUpdated')} AS p_upd FROM hdr),
records AS (
  SELECT {catalog_key_sql('f[p_pn + 1]')} AS part_number, {_attribute('f[p_man + 1]')} AS manufacturer,
         {_attribute('f[p_cls + 1]')} AS ihs_class, {_attribute('f[p_cat + 1]')} AS ihs_category,
         {_attribute('f[p_sub + 1]')} AS sub_category, {_attribute("coalesce(f[p_life + 1], '')")} AS lifecycle_status,
         CASE WHEN regexp_full_match(f[p_upd + 1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(f[p_upd + 1] AS DATE) END AS last_updated,
         shard, line_no
  FROM framed, more WHERE len(f) > greatest(p_pn, p_cls, p_cat, p_sub, p_man)
)
SELECT part_number, manufacturer, ihs_class, ihs_category, sub_category, lifecycle_status, last_updated FROM records
QUALIFY row_number() OVER (
  PARTITION BY part_number, manufacturer
  ORDER BY last_updated DESC NULLS LAST, shard DESC NULLS LAST, line_no DESC NULLS LAST) = 1
"""


def labelled_cte(where: str) -> str:
    """Strict-keyed relation rows passing ``where``, flagged against the verbatim equivalence pairs."""
    return f"""
keyed AS (
  SELECT {strict_key_sql('part1')} AS part1, {strict_key_sql('part2')} AS part2,
         weight, category1, category2
  FROM part_relations WHERE {where}
), known AS (SELECT DISTINCT part1, part2 FROM equiv_pairs),
labelled AS (
  SELECT k.*, CASE WHEN n.part1 IS NULL THEN 'N' ELSE 'Y' END AS isfff
  FROM keyed k LEFT JOIN known n ON n.part1 = k.part1 AND n.part2 = k.part2
)"""


def bridge_neighbours_cte(category: str = CATEGORY) -> str:
    return f"""
nb AS (
  SELECT part2 AS bridge, part1 AS part, max(weight) AS weight
  FROM part_relations
  WHERE category1 = '{category}' AND coalesce(category2, '') <> '{category}'
  GROUP BY part2, part1
), bp AS (
  SELECT a.bridge, a.part AS part1, b.part AS part2,
         coalesce(CAST(a.weight AS VARCHAR), '') || ':' || coalesce(CAST(b.weight AS VARCHAR), '') AS weight
  FROM nb a JOIN nb b ON a.bridge = b.bridge AND a.part <> b.part
)"""


def report_sql(catalog_key: str = "part_number", where: str = f"category1 = '{CATEGORY}' AND category2 = '{CATEGORY}'",
               th_wt: int = 10000, extra_columns: str = "", first_only: bool = False) -> str:
    """The direct-pair report: labelled rows under the ceiling with every
    manufacturer combination of both parts (only the first part's with
    ``first_only``)."""
    final = f"""
SELECT f.part1, f.part2, f.weight, {extra_columns} f.isfff, f.manu1, coalesce(m.manufacturer, '#####') AS manu2
FROM first f LEFT JOIN manu m ON m.part = f.part2
"""
    if first_only:
        final = "SELECT part1, part2, weight, isfff, manu1 FROM first"
    return f"""
WITH {CATALOG_CTE.strip()},
{labelled_cte(where).strip()},
manu AS (SELECT DISTINCT {catalog_key} AS part, manufacturer FROM catalog),
first AS (
  SELECT l.*, coalesce(m.manufacturer, '#####') AS manu1
  FROM labelled l LEFT JOIN manu m ON m.part = l.part1
  WHERE l.weight <= {th_wt}
)
{final}"""
