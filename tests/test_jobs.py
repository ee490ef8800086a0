"""Hand-worked results of analysis queries and of the jobs that write files.

Part numbers, manufacturers and searchers below are made up for the tests.
"""

from __future__ import annotations

import bz2
import gzip
import os
from collections import Counter

import pytest

from partgraph import schemas
from partgraph.operators import catalog as cat
from partgraph.operators import equivalence as eq
from partgraph.plans import audience, groups, parts

HEADER = "MfrPartNumber\tIhsClass\tIhsCategory\tSubCategory\tManufacturer\tLifecycleStatus\tLastUpdated"
LOG = "part_number string, category string, ct_remote_address string, ct_user_agent string"


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def lines(spark, path) -> list[str]:
    return sorted(row[0] for row in spark.read.option("lineSep", "\n").text(path).collect())


@pytest.fixture()
def make(spark):
    return lambda schema, *values: spark.createDataFrame(list(values), schema)


@pytest.fixture()
def offers(make):
    made = [("A", "Acme"), ("A", "Acme"), ("B", "Bolt"), ("B", "Acme"), ("C", "Acme"), ("C", "#####")]
    return make(schemas.CATALOG, *[(part, "c", "c", "c", maker) for part, maker in made])


def catalog_lines(make, *data):
    return make(schemas.CATALOG_LINES, *[(schemas.HEADER_SHARD, i, line) for i, line in enumerate([HEADER, *data])])


def test_multi_source_parts(offers):
    assert rows(cat.multi_source_parts(offers)) == Counter([("B", 2), ("C", 2)])


def test_one_way_and_unmatchable_equivalents(make, spark, scratch):
    equiv = make(schemas.EQUIV_PAIRS, ("a", "b"), ("B", "A"), ("C", "D"), ("c", "D"), ("E", "E"))
    assert rows(eq.asymmetric_pairs(equiv)) == Counter([("C", "D")])
    parts.run_validate_equiv_pairs(equiv, os.path.join(scratch, "unmatchable"))
    assert lines(spark, os.path.join(scratch, "unmatchable")) == ["a\tb\tA\tB", "c\tD\tC\tD"]


def test_searcher_count_job(make, spark, scratch):
    log = make(LOG, ("a-1", "MCU", "1", "x"), ("a-1", "MCU", "1", "x"), ("a-1", "MCU", "2", None), ("a-1", "RES", "3", "x"))
    audience.run_unique_users_per_part(log, os.path.join(scratch, "users"), "MCU")
    assert lines(spark, os.path.join(scratch, "users")) == ["a-1\t2"]


def test_labelling_from_group_lines_counts_and_sets_aside(make, spark, scratch):
    listed = make(schemas.EQUIV_GROUPS, ("g1", "m\x07a\x07m\x07b"), ("g2", None), ("g3", "m\x07a\x07m"))
    relations = make(schemas.RELATIONS, ("a", "b", 1, "MCU", "MCU"), ("a", "c", 1, "MCU", "MCU"))
    out, bad = os.path.join(scratch, "labelled"), os.path.join(scratch, "malformed")
    counts = groups.run_label_direct_pairs_from_groups(relations, listed, out, bad, "MCU", "MCU")
    assert counts == {"groups_processed": 1, "malformed_lines": 2, "fff_flagged": 1}
    assert lines(spark, out) == ["A\tB\t1\tMCU\tMCU\tY", "A\tC\t1\tMCU\tMCU\tN"]
    assert lines(spark, bad) == ["g2\t", "g3\tm\x07a\x07m"]


def test_equivalence_pairs_follow_the_group_lines(make, spark, scratch):
    listed = make(schemas.EQUIV_GROUPS, ("g1", "m\x07a 1\x07m\x07b\x07m\x07B"), ("g2", "m\x07a 1\x07m\x07b\x07m\x07B"), ("g3", None), ("g4", "m\x07c\x07m"))
    equiv = make(schemas.EQUIV_PAIRS, ("A1", "B"), ("C", "D"), ("c", "d"), ("E", "e"))
    out, bad = os.path.join(scratch, "changes"), os.path.join(scratch, "malformed")
    assert groups.run_equiv_pair_updates(equiv, listed, out, bad) == {"malformed_lines": 2}
    assert lines(spark, out) == ["B\tA1\tadd", "C\tD\tremove"]
    assert lines(spark, bad) == ["g3\t", "g4\tm\x07c\x07m"]


def test_newest_catalogue_line_counts(make):
    catalog = catalog_lines(
        make, "a\tx\tx\tx\tAcme\tActive\t2012-01-31", "A\ty\tx\tx\tAcme\tObsolete\t2013-02-28", "A\tz\tx\tx\tAcme\tActive\t2013-02-30",
        "A\tz\tx\tx\tBolt", "A\tw\tx\tx\tBolt\t\"\"\t", "short",
    )
    got = {(row.part_number, row.manufacturer): (row.ihs_class, row.lifecycle_status, str(row.last_updated)) for row in cat.current_catalog(catalog, HEADER).collect()}
    assert got == {("A", "Acme"): ("y", "Obsolete", "2013-02-28"), ("A", "Bolt"): ("w", "#####", "None")}
