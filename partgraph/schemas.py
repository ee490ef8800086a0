"""Fixed schemas of the datasets and the constants the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# Placeholder written for a missing manufacturer or a blank catalogue attribute.
SENTINEL = "#####"

# Category used by the documented runs of the category-scoped jobs.
DEFAULT_CATEGORY = "Microcontrollers and Processors"

# Weight ceiling of the documented manufacturer attachment runs.
DEFAULT_WEIGHT_CEILING = 10000

# The catalogue extract carries its header only on the first line of this shard.
HEADER_SHARD = "part-r-00000.gz"

# Catalogue header names, in output order, with the cleaned column each becomes.
CATALOG_COLUMNS = (
    ("MfrPartNumber", "part_number"),
    ("IhsClass", "ihs_class"),
    ("IhsCategory", "ihs_category"),
    ("SubCategory", "sub_category"),
    ("Manufacturer", "manufacturer"),
)

FLAG_YES = "Y"
FLAG_NO = "N"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()

RELATIONS = _struct(("part1", S), ("part2", S), ("weight", I), ("category1", S), ("category2", S))
EQUIV_PAIRS = _struct(("part1", S), ("part2", S))
EQUIV_GROUPS = _struct(("group_id", S), ("members", S))
CATALOG_LINES = _struct(("shard", S), ("line_no", L), ("line", S))
CATALOG = _struct(
    ("part_number", S), ("ihs_class", S), ("ihs_category", S), ("sub_category", S), ("manufacturer", S)
)
SEARCH_LOG = _struct(
    ("search_id", L),
    ("ts", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("part_number", S),
    ("category", S),
    ("ct_remote_address", S),
    ("ct_user_agent", S),
)
DIRECT_PAIRS = _struct(
    ("part1", S), ("part2", S), ("weight", I), ("category1", S), ("category2", S), ("isfff", S)
)
SLIM_PAIRS = _struct(("part1", S), ("part2", S), ("weight", I), ("isfff", S))
FIRST_MANUFACTURER = _struct(("part1", S), ("part2", S), ("weight", I), ("isfff", S), ("manu1", S))
SECOND_MANUFACTURER = _struct(
    ("part1", S), ("part2", S), ("weight", I), ("isfff", S), ("manu1", S), ("manu2", S)
)
BRIDGE_PAIRS = _struct(("part1", S), ("part2", S), ("weight", S))
BRIDGE_PAIRS_CHECKED = _struct(("part1", S), ("part2", S), ("weight", S), ("isfff", S))
UNIQUE_USERS = _struct(("part_number", S), ("cnt", L))
