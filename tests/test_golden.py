"""Small hand-built cases whose expected rows were worked out by hand.

Part numbers, manufacturers and searchers below are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partgraph import schemas
from partgraph.functions.keys import first_token
from partgraph.operators import audience as au
from partgraph.operators import catalog as cat
from partgraph.operators import equivalence as eq
from partgraph.operators import groups as gr
from partgraph.operators.components import connected_components
from partgraph.operators.lines import line_offsets

RELATIONS = [
    ("ab-1", "cd 2", 5, "MCU", "MCU"),
    ("cd 2", "ab-1", 7, "MCU", "MCU"),
    ("AB1", "CD2", 10, "MCU", "MCU"),
    ("ab-1", "ef/3", 10, "MCU", "MCU"),
    ("ab-1", "ef/3", 11, "MCU", "MCU"),
    ("ab-1", "r1", 2, "MCU", "RES"),
    ("cd 2", "r1", 3, "MCU", "RES"),
    ("cd 2", "r1", 9, "MCU", "RES"),
    ("ab-1", "r2", 4, "MCU", "RES"),
    ("AB1", "r2", 6, "MCU", "RES"),
    ("r1", "ef/3", 8, "RES", "MCU"),
    ("ef/3", "r3", 1, "MCU", "RES"),
]
EQUIV = [("AB1", "CD2"), ("AB1", "CD2"), ("cd-2", "ab-1")]
CATALOG_HEADER = "MfrPartNumber\tIhsClass\tIhsCategory\tSubCategory\tManufacturer\tExtra"
CATALOG_ROWS = [
    '"<b>ab-1</b>"\tMCU\t8bit\tx\tAcme\tz',
    'AB 1\tMCU\t""\t\tBolt\tz',
    "AB1\tMCU\t8bit\tx\tAcme\tz",
    "cd2\tMCU\t8bit\tx\t\tz",
    "ef/3\tMCU\t8bit\tx\tCore\tz",
]
SEARCHES = [
    ("ab-1", "MCU", "1", "23"),
    ("ab-1", "MCU", "12", "3"),
    ("ab-1", "MCU", "1", "23"),
    ("AB1", "MCU", "1", "23"),
    ("r1", "RES", "1", "23"),
]


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def relations(spark):
    return spark.createDataFrame(RELATIONS, schemas.RELATIONS)


@pytest.fixture()
def equiv(spark):
    return spark.createDataFrame(EQUIV, schemas.EQUIV_PAIRS)


@pytest.fixture()
def catalog_lines(spark):
    lines = [("part-r-00000.gz", i, line) for i, line in enumerate([CATALOG_HEADER, *CATALOG_ROWS])]
    return spark.createDataFrame(lines, schemas.CATALOG_LINES)


@pytest.fixture()
def catalog(catalog_lines):
    return cat.extract_catalog(catalog_lines, CATALOG_HEADER)


def test_extract_catalog(catalog):
    assert rows(catalog) == Counter(
        [
            ("AB1", "MCU", "8bit", "x", "Acme"),
            ("AB1", "MCU", "#####", "#####", "Bolt"),
            ("AB1", "MCU", "8bit", "x", "Acme"),
            ("CD2", "MCU", "8bit", "x", "#####"),
            ("EF/3", "MCU", "8bit", "x", "Core"),
        ]
    )


def test_label_direct_pairs(relations, equiv):
    got = eq.label_direct_pairs(relations, equiv, "MCU", "MCU")
    assert rows(got) == Counter(
        [
            ("AB1", "CD2", 5, "MCU", "MCU", "Y"),
            ("CD2", "AB1", 7, "MCU", "MCU", "N"),
            ("AB1", "CD2", 10, "MCU", "MCU", "Y"),
            ("AB1", "EF3", 10, "MCU", "MCU", "N"),
            ("AB1", "EF3", 11, "MCU", "MCU", "N"),
        ]
    )


def test_unique_users(spark):
    log = spark.createDataFrame(SEARCHES, "part_number string, category string, ct_remote_address string, ct_user_agent string")
    assert rows(au.unique_users_per_part(log, "MCU")) == Counter([("ab-1", 2), ("AB1", 1)])
    assert rows(au.unique_users_per_part(log, "")) == Counter([("ab-1", 2), ("AB1", 1), ("r1", 1)])


def test_expand_groups(spark):
    bel = "\x07"
    lines = [
        ("g1", bel.join(["m", "ab-1", "m", "AB1", "m", "cd2"])),
        ("g2", bel.join(["m", "ef/3"])),
        ("g3", bel.join(["m", "ab1", "m", "cd 2", "m", "gh4"])),
    ]
    groups = spark.createDataFrame(lines, schemas.EQUIV_GROUPS)
    assert rows(gr.expand_groups(groups)) == Counter(
        [("AB1", "CD2", "g1"), ("CD2", "AB1", "g1"), ("AB1", "CD", "g3"), ("CD", "AB1", "g3")]
    )
    metrics = gr.group_expansion_metrics(groups).first().asDict()
    assert metrics == {"lines_read": 3, "malformed_lines": 0, "groups_processed": 3, "pairs": 4}


def test_expand_groups_malformed_and_repeated_lines(spark):
    bel = "\x07"
    lines = [
        ("g1", None),
        ("g2", "   "),
        ("g3", bel.join(["m", "a1", "m"])),
        ("g4", bel.join(["m", "a1", "m", "b2"])),
        ("g4", bel.join(["m", "a1", "m", "b2"])),
        ("g5", bel.join(["m", "", "m", "--", "m", "c3"])),
    ]
    groups = spark.createDataFrame(lines, schemas.EQUIV_GROUPS)
    got = rows(gr.expand_groups(groups))
    assert got == Counter({("A1", "B2", "g4"): 2, ("B2", "A1", "g4"): 2, ("", "C3", "g5"): 1, ("C3", "", "g5"): 1})
    metrics = gr.group_expansion_metrics(groups).first().asDict()
    assert metrics == {"lines_read": 6, "malformed_lines": 3, "groups_processed": 3, "pairs": 6}


def test_expand_groups_does_not_depend_on_the_pairs_per_task(spark):
    bel = "\x07"
    members = bel.join(t for i in range(30) for t in ("tag", f"p{i}"))
    groups = spark.createDataFrame([("big", members), ("big", members)], schemas.EQUIV_GROUPS)
    whole = rows(gr.expand_groups(groups))
    assert whole == rows(gr.expand_groups(groups, pairs_per_task=7))
    assert sum(whole.values()) == 2 * 30 * 29


def test_many_copies_of_a_large_line_are_expanded_in_chunks(spark):
    bel = "\x07"
    big = bel.join(t for i in range(30) for t in ("tag", f"p{i}"))
    other = bel.join(t for i in range(25) for t in ("tag", f"q-{i % 20}"))
    lines = [("big", big)] * 40 + [("big", other), ("o", other), ("o", other), ("small", bel.join(["t", "x", "t", "y"]))]
    groups = spark.createDataFrame(lines, schemas.EQUIV_GROUPS)
    whole = rows(gr.expand_groups(groups))
    assert whole == rows(gr.expand_groups(groups, pairs_per_task=7))
    assert sum(whole.values()) == 40 * 30 * 29 + 3 * 20 * 19 + 2
    assert whole[("P0", "P1", "big")] == 40


def test_line_offsets(spark):
    lines = spark.createDataFrame([("s", 0, "ab"), ("s", 1, "cde"), ("s", 2, "f")], schemas.CATALOG_LINES)
    got = {r.line_no: r.offset for r in line_offsets(lines).collect()}
    assert got == {0: 0, 1: 3, 2: 7}
    small_blocks = {r.line_no: r.offset for r in line_offsets(lines, block_lines=1).collect()}
    assert small_blocks == got


def test_line_offsets_count_utf8_bytes(spark):
    lines = spark.createDataFrame([("s", 0, "µΩ\r"), ("s", 1, "x")], schemas.CATALOG_LINES)
    got = {r.line_no: r.offset for r in line_offsets(lines).collect()}
    assert got == {0: 0, 1: len("µΩ\r".encode()) + 1}


def test_missing_header_column_is_named(spark):
    with pytest.raises(ValueError, match="IhsCategory, Manufacturer"):
        cat.header_positions("MfrPartNumber\tIhsClass\tSubCategory")


def test_header_last_position_wins():
    positions = cat.header_positions("Manufacturer\tMfrPartNumber\tIhsClass\tIhsCategory\tSubCategory\tManufacturer")
    assert positions["Manufacturer"] == 5


def test_short_lines_and_trailing_empty_fields(spark):
    header = "MfrPartNumber\tIhsClass\tIhsCategory\tSubCategory\tManufacturer"
    lines = spark.createDataFrame(
        [
            ("part-r-00000.gz", 0, header),
            ("part-r-00000.gz", 1, "a1\tC\t\t\t"),
            ("part-r-00000.gz", 2, "a2\tC\tx"),
            ("part-r-00001.gz", 0, "b1\tC\tx\ty\tM"),
            ("part-r-00001.gz", 1, header),
            ("part-r-00001.gz", 2, ""),
        ],
        schemas.CATALOG_LINES,
    )
    got = rows(cat.extract_catalog(lines, header))
    assert got == Counter([("A1", "C", "#####", "#####", "#####"), ("B1", "C", "x", "y", "M")])
    short = {(r.shard, r.line_no, r.fields) for r in cat.short_lines(lines, header).collect()}
    assert short == {("part-r-00000.gz", 2, 3), ("part-r-00001.gz", 2, 1)}


def test_components_of_random_graphs_agree_with_union_find(spark):
    rng = random.Random(7)
    edges, expected = [("A0", "D0"), ("D0", "C0"), ("C0", "E0"), ("E0", "B0")], {}
    for graph in range(1, 60):
        edges += [tuple(f"{rng.choice('ABCDEFGH')}{graph}" for _ in range(2)) for _ in range(rng.randint(1, 9))]
    parent = {node: node for edge in edges for node in edge}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for u, v in edges:
        low, high = sorted((find(u), find(v)))
        parent[high] = low
    expected = Counter((node, find(node)) for node in parent)
    assert rows(connected_components(spark.createDataFrame(edges, "u string, v string"))) == expected


def test_punctuation_only_part_is_an_ordinary_empty_key(spark):
    relations = spark.createDataFrame([("--", "a-1", 1, "MCU", "MCU")], schemas.RELATIONS)
    equiv = spark.createDataFrame([("", "A1")], schemas.EQUIV_PAIRS)
    got = eq.label_direct_pairs(relations, equiv, "MCU", "MCU").first()
    assert (got.part1, got.part2, got.isfff) == ("", "A1", "Y")


def test_equivalence_is_directional_and_verbatim(spark):
    relations = spark.createDataFrame([("a1", "b2", 1, "C", "C"), ("b2", "a1", 1, "C", "C")], schemas.RELATIONS)
    equiv = spark.createDataFrame([("A1", "B2"), ("b2", "a1")], schemas.EQUIV_PAIRS)
    flags = {(r.part1, r.isfff) for r in eq.label_direct_pairs(relations, equiv, "C", "C").collect()}
    assert flags == {("A1", "Y"), ("B2", "N")}


def test_multiple_manufacturers_fan_out(spark):
    pairs = spark.createDataFrame([("P1", "P2", 1, "N")], schemas.SLIM_PAIRS)
    catalog = spark.createDataFrame(
        [("P1", "c", "c", "c", "M1"), ("P1", "c", "c", "c", "M2"), ("P1", "c", "c", "c", "M1"), ("P2", "c", "c", "c", "#####")],
        schemas.CATALOG,
    )
    first = cat.attach_manufacturer(pairs, catalog, 0, "manu1", 10)
    second = cat.attach_manufacturer(first, catalog, "part2", "manu2", 10)
    assert rows(second) == Counter([("P1", "P2", 1, "N", "M1", "#####"), ("P1", "P2", 1, "N", "M2", "#####")])


def test_strict_catalog_keys_match_punctuated_numbers(spark):
    pairs = spark.createDataFrame([("EF3", "X", 1, "N")], schemas.SLIM_PAIRS)
    catalog = spark.createDataFrame([("EF/3", "c", "c", "c", "Core")], schemas.CATALOG)
    plain = cat.attach_manufacturer(pairs, catalog, "part1", "manu1", 10).first().manu1
    strict = cat.attach_manufacturer(pairs, catalog, "part1", "manu1", 10, normalize_catalog_key=True).first().manu1
    assert (plain, strict) == ("#####", "Core")


def test_unique_users_keep_address_and_agent_apart(spark):
    log = spark.createDataFrame(
        [("p", "C", "1", "23"), ("p", "C", "12", "3"), ("p", "C", None, "x"), ("p", "C", "", "x"), (None, "C", "a", "b")],
        "part_number string, category string, ct_remote_address string, ct_user_agent string",
    )
    assert rows(au.unique_users_per_part(log, "C")) == Counter([("p", 3), ("", 1)])


def test_expand_groups_cut_at_first_white_space(spark):
    got = spark.createDataFrame([(" \tm\x07a-1\x07m\x07b 2",)], "members string").select(
        F.split(first_token("members"), "\x07", -1).alias("t")
    )
    assert got.first().t == ["m", "a-1", "m", "b"]


def test_header_row_can_be_kept(catalog_lines):
    kept = cat.extract_catalog(catalog_lines, CATALOG_HEADER, keep_header_row=True)
    assert kept.filter(F.col("part_number") == "MFRPARTNUMBER").count() == 1
    assert kept.count() == 6


def test_grid_expansion_matches_every_ordered_pair(spark):
    from partgraph.operators.pairs import group_sizes, ordered_pairs_within_groups

    members = [("hub", f"p{i}", i if i % 7 else None) for i in range(60)]
    members += [("solo", "only", 1), ("two", "x", 1), ("two", "y", None)]
    df = spark.createDataFrame(members, "g string, m string, w int")
    expected = Counter(
        (g, a, b, wa, wb)
        for g, a, wa in members
        for h, b, wb in members
        if g == h and a != b
    )
    for budget in (1, 50, 400, 4_000_000):
        got = ordered_pairs_within_groups(df, ["g"], "m", ["w"], pairs_per_task=budget)
        assert rows(got.select("g", "a", "b", "a_w", "b_w")) == expected
    sides = {r.g: (r._n, r._s) for r in group_sizes(df, ["g"], pairs_per_task=400).collect()}
    assert sides == {"hub": (60, 3), "two": (2, 1)}


def test_manufacturer_conflicts(spark):
    catalog_rows = spark.createDataFrame(
        [
            ("AB-1", "Acme"), ("AB1", "Acme"), ("AB1", "Acme"),  # two spellings, same maker: no conflict
            ("CD/2", "Acme"), ("CD2", "Bolt"),  # each spelling names another maker
            ("EF3", "Acme"), ("EF-3", "Acme"), ("EF-3", "#####"),  # one spelling names one more
            ("GH4", "Acme"), ("GH4", "Bolt"),  # one spelling, two makers: no conflict
        ],
        "part_number string, manufacturer string",
    )
    got = cat.manufacturer_conflicts(catalog_rows)
    assert rows(got) == Counter([("CD2", 2, 2, 2), ("EF3", 2, 2, 3)])
