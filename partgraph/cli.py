"""Command-line runner for the jobs over tab-separated and text files.

    python -m partgraph <job> [options]

Inputs are the file layouts the jobs exchange: headerless tab-separated
relations and equivalence pairs, raw catalogue shards with the header on the
first line of ``part-r-00000.gz``, named-field tab-separated outputs (data
plus a ``_header`` side-car) and equivalence group lines (a group id, white
space, then the member list). Every job replaces its output folder whole.
Pass ``--parquet`` to read Parquet tables with the same columns instead.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph import schemas
from partgraph.operators import audience as au
from partgraph.operators import bridges as br
from partgraph.plans import bridge as bridge_plans
from partgraph.plans import catalog as catalog_plans
from partgraph.plans import direct as direct_plans
from partgraph.plans import groups as group_plans
from partgraph.plans.text import run_recompress_text
from partgraph.session import build_session
from partgraph.sources import text as tsv

_SPACE = r"[ \t\n\x0B\f\r]"


def _read(spark: SparkSession, path: str, schema, parquet: bool) -> DataFrame:
    if parquet:
        return spark.read.schema(schema).parquet(path)
    return tsv.read_tsv(spark, path, schema)


def _group_lines(spark: SparkSession, path: str, parquet: bool) -> DataFrame:
    if parquet:
        return spark.read.schema(schemas.EQUIV_GROUPS).parquet(path)
    lines = tsv.read_lines(spark, path)
    return lines.select(
        F.regexp_extract("value", f"(?s)^{_SPACE}*([^ \\t\\n\\x0B\\f\\r]+)", 1).alias("group_id"),
        F.regexp_extract("value", f"(?s)^{_SPACE}*[^ \\t\\n\\x0B\\f\\r]+(.*)$", 1).alias("members"),
    )


def _catalog_lines(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    header = spark.read.option("lineSep", "\n").text(f"{path.rstrip('/')}/{schemas.HEADER_SHARD}").first()
    if header is None:
        raise ValueError(f"{path}/{schemas.HEADER_SHARD} holds no header line")
    return tsv.read_shard_lines(spark, path), header[0]


def _catalog(spark: SparkSession, path: str, parquet: bool) -> DataFrame:
    if parquet:
        return spark.read.schema(schemas.CATALOG).parquet(path)
    return tsv.read_named_tsv(spark, path)


def _print(result) -> None:
    if result:
        print(json.dumps(result, default=str))


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    job, pq = args.job, args.parquet
    if job == "extract-catalog":
        lines, header = _catalog_lines(spark, args.catalog_dir)
        catalog_plans.run_extract_catalog(lines, header, args.out, args.quarantine)
    elif job == "label-direct-pairs":
        relations = _read(spark, args.related, schemas.RELATIONS, pq)
        equiv = _read(spark, args.equiv, schemas.EQUIV_PAIRS, pq)
        _print(direct_plans.run_label_direct_pairs(relations, equiv, args.out, args.category1, args.category2))
    elif job == "slim-pairs":
        labelled = _read(spark, args.pairs, schemas.DIRECT_PAIRS, pq)
        direct_plans.run_slim_pairs(labelled, args.out, args.files)
    elif job == "attach-manufacturer":
        pairs = tsv.read_named_tsv(spark, args.pairs, types={"weight": schemas.I}) if args.named_input else _read(
            spark, args.pairs, schemas.SLIM_PAIRS, pq
        )
        key = int(args.key_col) if args.key_col is not None and args.key_col.isdigit() else args.key_col
        catalog = _catalog(spark, args.catalog, pq)
        _print(direct_plans.run_attach_manufacturer(pairs, catalog, args.out, key, args.th_wt, args.out_col))
    elif job == "bridge-pairs":
        relations = _read(spark, args.related, schemas.RELATIONS, pq)
        tsv.write_tsv(br.bridge_pairs(relations, args.category), args.out)
    elif job == "label-bridge-pairs":
        pairs = _read(spark, args.pairs, schemas.BRIDGE_PAIRS, pq)
        equiv = _read(spark, args.equiv, schemas.EQUIV_PAIRS, pq)
        _print(bridge_plans.run_label_bridge_pairs(pairs, equiv, args.out))
    elif job == "unique-users":
        log = spark.read.schema(schemas.SEARCH_LOG).parquet(args.search_log) if pq else tsv.read_named_tsv(
            spark, args.search_log
        )
        tsv.write_tsv(au.unique_users_per_part(log, args.category), args.out)
    elif job == "recompress-text":
        run_recompress_text(spark, args.source, args.out, with_offsets=args.with_offsets)
    elif job == "expand-groups":
        _print(group_plans.run_expand_groups(_group_lines(spark, args.groups, pq), args.out, args.malformed))
    elif job == "direct-pair-report":
        relations = _read(spark, args.related, schemas.RELATIONS, pq)
        equiv = _read(spark, args.equiv, schemas.EQUIV_PAIRS, pq)
        lines, header = _catalog_lines(spark, args.catalog_dir)
        _print(
            direct_plans.run_direct_pair_report(
                relations, equiv, lines, args.out, args.quarantine, args.category1, args.category2, args.th_wt,
                header=header,
            )
        )
    elif job == "direct-pair-report-all-categories":
        relations = _read(spark, args.related, schemas.RELATIONS, pq)
        equiv = _read(spark, args.equiv, schemas.EQUIV_PAIRS, pq)
        lines, header = _catalog_lines(spark, args.catalog_dir)
        _print(
            direct_plans.run_direct_pair_report_all_categories(
                relations, equiv, lines, args.out, args.quarantine, args.th_wt, header
            )
        )
    elif job == "bridge-pair-report":
        relations = _read(spark, args.related, schemas.RELATIONS, pq)
        equiv = _read(spark, args.equiv, schemas.EQUIV_PAIRS, pq)
        _print(bridge_plans.run_bridge_pair_report(relations, equiv, args.out, args.category))
    else:
        raise ValueError(f"unknown job {job!r}")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="partgraph", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    top.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    top.add_argument("--parquet", action="store_true", help="read Parquet tables instead of text files")
    top.add_argument("--cluster-profile", action="store_true", help="apply the large-cluster session settings")
    jobs = top.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name, help=help_text)
        sub.add_argument("--out", required=True)
        return sub

    j = job("extract-catalog", "clean raw catalogue shards into the five-column catalogue")
    j.add_argument("--catalog-dir", required=True)
    j.add_argument("--quarantine")
    j = job("label-direct-pairs", "flag direct pairs of one category pair as equivalent or not")
    j.add_argument("--category1", required=True)
    j.add_argument("--category2", required=True)
    j.add_argument("--equiv", required=True)
    j.add_argument("--related", required=True)
    j = job("slim-pairs", "drop the category columns of labelled pairs")
    j.add_argument("--pairs", required=True)
    j.add_argument("--files", type=int, default=None)
    j = job("attach-manufacturer", "cap the weight and attach every manufacturer of one part")
    j.add_argument("--th-wt", type=int, required=True)
    j.add_argument("--key-col", required=True, help="column name or 0-based position")
    j.add_argument("--catalog", required=True)
    j.add_argument("--pairs", required=True)
    j.add_argument("--named-input", action="store_true", help="pairs are named-field output of this job")
    j.add_argument("--out-col", default=None)
    j = job("bridge-pairs", "pair in-category parts that share an out-of-category neighbour")
    j.add_argument("--category", required=True)
    j.add_argument("--related", required=True)
    j = job("label-bridge-pairs", "strict-key bridge pairs and flag them")
    j.add_argument("--equiv", required=True)
    j.add_argument("--pairs", required=True)
    j = job("unique-users", "distinct searchers per part number")
    j.add_argument("--category", default=None)
    j.add_argument("--search-log", required=True)
    j = job("recompress-text", "rewrite compressed text files as gzip, lines in place")
    j.add_argument("--source", required=True)
    j.add_argument("--with-offsets", action="store_true")
    j = job("expand-groups", "expand equivalence group lines into ordered pairs")
    j.add_argument("--groups", required=True)
    j.add_argument("--malformed")
    j = job("direct-pair-report", "the whole direct-pair chain, final report only")
    j.add_argument("--category1", required=True)
    j.add_argument("--category2", required=True)
    j.add_argument("--th-wt", type=int, required=True)
    j.add_argument("--equiv", required=True)
    j.add_argument("--related", required=True)
    j.add_argument("--catalog-dir", required=True)
    j.add_argument("--quarantine")
    j = job("direct-pair-report-all-categories", "the direct-pair chain for every category pair at once")
    j.add_argument("--th-wt", type=int, required=True)
    j.add_argument("--equiv", required=True)
    j.add_argument("--related", required=True)
    j.add_argument("--catalog-dir", required=True)
    j.add_argument("--quarantine")
    j = job("bridge-pair-report", "the whole bridge chain, final report only")
    j.add_argument("--category", required=True)
    j.add_argument("--equiv", required=True)
    j.add_argument("--related", required=True)
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    profile = "cluster" if args.cluster_profile else "default"
    spark = build_session(master=args.master, app_name=f"partgraph-{args.job}", profile=profile)
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
