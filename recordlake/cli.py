"""Command-line interface: ``python -m recordlake --help``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recordlake.functions.lease import LEASE_MODES
from recordlake.functions.months import Period
from recordlake.operators.rule_sets import read_rule_set
from recordlake.plans import stages
from recordlake.plans.etl import run_stages
from recordlake.plans.flow import dry_run
from recordlake.plans.health import check_raw_zone
from recordlake.plans.lake import Lake, StageManifest
from recordlake.plans.loading import load_csv_folder
from recordlake.plans.schema import NOTICE_SCHEMA, RECORD_ID
from recordlake.plans.settings import PUBLISHED_PERIOD, RunSettings
from recordlake.plans.validation import RULE_SETS
from recordlake.profiling.report import write_profile
from recordlake.queries.registry import all_queries
from recordlake.session import build_session
from recordlake.sources.arrivals import BATCH_BYTES, read_file_stream
from recordlake.sources.catalog import publish_table
from recordlake.sources.landing import read_landing_stream
from recordlake.streaming.hashed_zone import HashedZone
from recordlake.streaming.ingest import CsvIngest

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        options.action(build_session(), options)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    loader = partial(load_csv_folder, folder=options.input) if options.input else None
    lake = _create_lake(spark, options)
    settings = _settings(spark, options)
    _print_receipts(
        *run_stages(
            lake,
            loader,
            _read_dictionary(spark, options),
            settings,
            options.run_id,
            options.stop_after,
        )
    )


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    stage = stages.build_downstream_stages(
        _read_dictionary(spark, options), _settings(spark, options)
    )[options.name]
    _print_receipts(stage(_create_lake(spark, options)))


def _dry_run(spark: SparkSession, options: argparse.Namespace) -> None:
    valid_df = _create_lake(spark, options).read("validated")
    dry_run(
        valid_df, _settings(spark, options), options.rows_per_source, options.seed
    ).show(_MAX_DISPLAY_ROWS)


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _create_lake(spark, options)
    check_raw_zone(lake, f"{options.output}/health").show(_MAX_DISPLAY_ROWS)
    if options.full:
        write_profile(lake.read("raw"), options.output, RECORD_ID)["alerts"].show(
            _MAX_DISPLAY_ROWS
        )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_table(
        spark, _create_lake(spark, options).finished_zone("hashed"), options.table
    ).printSchema()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.job == "ingest":
        job = CsvIngest(spark, options.output)
        stream = read_landing_stream(spark, options.input, options.batch_bytes)
    else:
        dictionary = _read_dictionary(spark, options)
        if dictionary is None:
            raise SystemExit("notices can be validated only against a --dictionary")
        job = HashedZone(spark, options.output, dictionary, _settings(spark, options))
        stream = read_file_stream(
            spark, options.input, NOTICE_SCHEMA, batch_bytes=options.batch_bytes
        )
    if options.every:
        job.start(stream, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream)
        job.read().show(_MAX_DISPLAY_ROWS)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _create_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(
        spark, options.lake, mounted={"raw": options.raw} if options.raw else {}
    )


def _read_dictionary(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return spark.read.parquet(options.dictionary) if options.dictionary else None


def _settings(spark: SparkSession, options: argparse.Namespace) -> RunSettings:
    salt = options.salt_file.read_text().rstrip("\n") if options.salt_file else None
    fmt = "json" if options.rules.endswith(".json") else "parquet"
    rule_set = RULE_SETS.get(options.rules) or read_rule_set(
        spark.read.load(options.rules, fmt, multiLine=True)
    )
    return RunSettings(
        options.run_date, Period(*options.period), options.lease_mode, salt, rule_set
    )


def _print_receipts(*manifests: StageManifest) -> None:
    for manifest in manifests:
        print(json.dumps(asdict(manifest)))


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="the folder that holds the zones")
    lake.add_argument(
        "--raw",
        help="a raw zone that lies outside the lake, to be read but never written",
    )

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--dictionary",
        help="Parquet table of field_name and allowed_value (default: learn it)",
    )
    rules.add_argument(
        "--rules",
        default="standard",
        help=f"{' or '.join(RULE_SETS)}, or a .json file or Parquet table of column_name, rule and parameter",
    )
    rules.add_argument(
        "--period",
        nargs=2,
        metavar="YYYY-MM",
        default=(PUBLISHED_PERIOD.first, PUBLISHED_PERIOD.last),
    )
    rules.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    rules.add_argument(
        "--lease-mode", choices=LEASE_MODES, default=RunSettings.lease_mode
    )
    rules.add_argument(
        "--salt-file",
        type=Path,
        help="a local file with a secret to mix into the digests",
    )

    parser = argparse.ArgumentParser(
        prog="recordlake", description="Build and check a lake of resale records."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run_cmd = commands.add_parser(
        "run",
        parents=[lake, rules],
        help="run all stages, or resume a run that stopped",
    )
    run_cmd.add_argument(
        "--input",
        help="landing folder of CSV downloads (default: start from the stored raw zone)",
    )
    run_cmd.add_argument(
        "--run-id", help="give the same id again to skip the stages that have finished"
    )
    run_cmd.add_argument("--stop-after", choices=list(stages.STAGE_ZONES))
    run_cmd.set_defaults(action=_run_pipeline)

    stage_cmd = commands.add_parser(
        "stage",
        parents=[lake, rules],
        help="run one stage from the zone stored before it",
    )
    stage_cmd.add_argument(
        "name", choices=[name for name in stages.STAGE_ZONES if name != "load"]
    )
    stage_cmd.set_defaults(action=_run_stage)

    dry_run_cmd = commands.add_parser(
        "dry-run",
        parents=[lake, rules],
        help="try the rules on a sample, writing to no zone",
    )
    dry_run_cmd.add_argument("--rows-per-source", type=int, default=5)
    dry_run_cmd.add_argument("--seed", type=int, default=0)
    dry_run_cmd.set_defaults(action=_dry_run)

    profile_cmd = commands.add_parser(
        "profile", parents=[lake], help="check the health of the raw zone"
    )
    profile_cmd.add_argument(
        "--output", required=True, help="the folder for the report tables"
    )
    profile_cmd.add_argument(
        "--full", action="store_true", help="also store the whole automatic profile"
    )
    profile_cmd.set_defaults(action=_profile)

    publish_cmd = commands.add_parser(
        "publish", parents=[lake], help="register the hashed zone as an SQL table"
    )
    publish_cmd.add_argument("--table", required=True)
    publish_cmd.set_defaults(action=_publish)

    stream_cmd = commands.add_parser(
        "stream", parents=[rules], help="process what has arrived in a watched folder"
    )
    stream_cmd.add_argument(
        "job",
        choices=["ingest", "hashed"],
        help="load CSV files, or keep the hashed table of notices",
    )
    stream_cmd.add_argument("--input", required=True, help="the watched folder")
    stream_cmd.add_argument(
        "--output", required=True, help="the folder for the job's checkpoint and tables"
    )
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    stream_cmd.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much of a backlog to take at once",
    )
    stream_cmd.set_defaults(action=_stream)

    query_cmd = commands.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query_cmd.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query_cmd.add_argument("--data", required=True)
    query_cmd.add_argument(
        "--output",
        help="a new folder for the whole result (default: show its first rows)",
    )
    query_cmd.set_defaults(action=_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser
