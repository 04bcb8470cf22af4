"""Load game logs, enrich them with geolocation and local time, and report on them."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart import schemas
from daypart.catalog import discover_queries
from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.enrichment.time_of_day import build_lookup_df
from daypart.plans.loading import repair
from daypart.plans.loading.history import LoadHistory
from daypart.plans.loading.jobs import load_landing, load_raw
from daypart.plans.monitoring.reports import get_file_status
from daypart.plans.refresh import commands
from daypart.plans.refresh.jobs import build_from_files
from daypart.plans.refresh.trials import insert_json_record
from daypart.plans.staging import scans
from daypart.session import start_session
from daypart.sources import upkeep
from daypart.sources.inputs import SCHEMAS, InputTables
from daypart.sources.stage import FolderStage
from daypart.sources.table import Table
from daypart.sql_access import register_sql_views
from daypart.streaming.change_stream import ChangeStream
from daypart.streaming.refresh import (
    EventDrivenRefresh,
    ScheduledRefresh,
    ContinuousRefresh,
)
from daypart.streaming.runs import RunHistory

_STAGE_REPORTS = {
    "files": scans.list_files,
    "records": scans.scan_json,
    "whole": scans.scan_whole,
    "lines": scans.scan_text,
    "verdicts": scans.validate,
    "fields": scans.profile_fields,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daypart").setLevel(logging.INFO)
    args.run(args)


def _queries(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run one query on a directory of input tables."""
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"There is no query {args.name}; 'daypart queries' lists them."
        )
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }
    settings = {}
    for name, raw_value in _parse_key_value_pairs(args.set).items():
        if name not in defaults:
            raise SystemExit(
                f"{args.name} has no setting {name}. It has: {', '.join(defaults) or 'none'}."
            )
        settings[name] = (
            raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
        )
    _write_or_show(query(start_session(), args.data_dir, **settings), args)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query over input tables, stored tables and stage directories."""
    _write_or_show(_session_with_sources(args).sql(args.statement), args)


def _clone(args: argparse.Namespace) -> None:
    """Copy a stored table to a new backup."""
    print(commands.clone(start_session(), args.table, args.backup), "rows copied")


def _update(args: argparse.Namespace) -> None:
    """Update the rows of a stored table that meet a condition or match a source query."""
    spark = _session_with_sources(args)
    assignments = _parse_key_value_pairs(args.set)
    if bool(args.source) != bool(args.on):
        raise SystemExit("--source and --on go together.")
    if args.source:
        updated_count = commands.update_matched(
            spark,
            args.table,
            assignments,
            spark.sql(args.source),
            _parse_key_value_pairs(args.on),
        )
    else:
        updated_count = commands.update(spark, args.table, assignments, args.where)
    print(updated_count, "rows updated")


def _delete(args: argparse.Namespace) -> None:
    """Delete the rows of a stored table that meet a condition."""
    print(
        commands.delete(_session_with_sources(args), args.table, args.where),
        "rows deleted",
    )


def _truncate(args: argparse.Namespace) -> None:
    """Truncate a stored table and reset its load history."""
    print(commands.truncate(start_session(), args.table), "rows deleted")


def _insert(args: argparse.Namespace) -> None:
    """Append the result of a query to a stored table, or one JSON record to a raw table."""
    spark = _session_with_sources(args)
    if args.source:
        print(
            commands.insert(spark, args.table, spark.sql(args.source), args.key),
            "rows inserted",
        )
    else:
        insert_json_record(Table(spark, args.table), args.json)


def _repair(args: argparse.Namespace) -> None:
    """Deduplicate a landing table and backfill missing records from a stage directory."""
    landing_table = Table(start_session(), args.table)
    stage = FolderStage(landing_table.spark, args.stage, args.prefix)
    repair.deduplicate_landing(landing_table)
    repair.backfill_missing_records(
        landing_table, stage, LoadHistory(landing_table).loaded()
    )


def _stream(args: argparse.Namespace) -> None:
    """Show a change stream's pending rows, reset it to the table's current state, or drop it."""
    stream = ChangeStream(Table(start_session(), args.table), args.name)
    if args.action == "peek":
        _write_or_show(stream.pending(), args)
    elif args.action == "reset":
        ChangeStream.create(stream.table, args.name, if_exists="replace")
    else:
        stream.drop()


def _inspect(args: argparse.Namespace) -> None:
    """Inspect a stage directory without loading it."""
    _write_or_show(
        _STAGE_REPORTS[args.report](
            FolderStage(start_session(), args.stage, args.prefix)
        ),
        args,
    )


def _load(args: argparse.Namespace) -> None:
    """Load new files from a stage directory into a raw or landing table."""
    spark = start_session()
    load = load_landing if args.landing else load_raw
    load(spark, FolderStage(spark, args.stage, args.prefix), args.table, args.strict)


def _build(args: argparse.Namespace) -> None:
    """Load new files and rebuild the enriched table from all loaded data."""
    spark = start_session()
    feeds = [FolderStage(spark, args.stage, prefix) for prefix in args.prefix or [""]]
    enriched_table = build_from_files(
        spark, feeds, _enricher(spark, args), args.tables, args.grain
    )
    print(f"{enriched_table.path} has {enriched_table.read().count()} rows")


def _refresh(args: argparse.Namespace) -> None:
    """Load new files and merge them into the enriched table, once or on an interval."""
    spark = start_session()
    stage = FolderStage(spark, args.stage, args.prefix)
    enricher = _enricher(spark, args)
    partitioning = {"time_column": "game_event_utc", "grain": args.grain}
    enriched_table = Table.create(
        spark,
        f"{args.tables}/enriched",
        schemas.ENRICHED,
        **partitioning,
        if_exists="keep",
    )
    if args.full_history:
        raw_table = Table.create(
            spark, f"{args.tables}/raw", schemas.RAW, if_exists="keep"
        )
        job = ScheduledRefresh(stage, raw_table, enriched_table, enricher)
    else:
        path = f"{args.tables}/landing"
        landing_table = Table.create(
            spark, path, schemas.LANDING, time_column="load_ltz", if_exists="keep"
        )
        job = EventDrivenRefresh(stage, landing_table, enriched_table, enricher)
    if args.every is None:
        job.run_once()
    else:
        _monitor_job(job, args.every)


def _monitor_job(job: ContinuousRefresh, interval_seconds: int) -> None:
    """Run the job and show its status at each interval until it fails or the process receives SIGINT or SIGTERM."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    try:
        job.resume(interval_seconds)
        while not stop_event.wait(interval_seconds) and not job.wait(0.1):
            job.status().show(truncate=False)
    finally:
        job.pause()


def _status(args: argparse.Namespace) -> None:
    """Show the state and last run time of a table's load job, and count staged files by status."""
    spark = start_session()
    stage = FolderStage(spark, args.stage, args.prefix)
    table = Table(spark, args.table)
    if (run_history := RunHistory(table)).table.exists():
        run_history.status(stage).show(truncate=False)
    files_df = get_file_status(stage, LoadHistory(table).loaded())
    totals = F.count("*").alias("files"), F.sum("loaded_rows").alias("loaded_rows")
    _write_or_show(
        files_df.groupBy("status").agg(
            *totals, F.max("last_load_ltz").alias("last_load_ltz")
        ),
        args,
    )


def _runs(args: argparse.Namespace) -> None:
    """List the runs, pauses and resumes of a table's load job, latest first."""
    _write_or_show(
        RunHistory(Table(start_session(), args.table))
        .entries()
        .orderBy(F.desc("entry_no")),
        args,
    )


def _rejected(args: argparse.Namespace) -> None:
    """List the malformed files rejected while loading a table."""
    _write_or_show(LoadHistory(Table(start_session(), args.table)).rejected(), args)


def _show(args: argparse.Namespace) -> None:
    """Read a stored table."""
    _write_or_show(Table(start_session(), args.table).read(), args)


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's small files and list the paths it no longer references."""
    table = Table(start_session(), args.table)
    upkeep.compact(table, args.grain)
    _write_or_show(table.unused_paths(), args, width=0)


def _parse_key_value_pairs(pairs: Iterable[str]) -> dict[str, str]:
    return {key: value for key, _, value in (pair.partition("=") for pair in pairs)}


def _session_with_sources(args: argparse.Namespace) -> SparkSession:
    spark = start_session()
    inputs = {
        name: InputTables(spark, args.data_dir)[name]
        for name in SCHEMAS
        if args.data_dir
    }
    tables = {
        name: Table(spark, path).read()
        for name, path in _parse_key_value_pairs(args.tables).items()
    }
    stages = {
        name: FolderStage(spark, path, args.prefix)
        for name, path in _parse_key_value_pairs(args.stages).items()
    }
    register_sql_views(spark, inputs | tables | stages)
    return spark


def _enricher(spark: SparkSession, args: argparse.Namespace) -> Enricher:
    labels_df = (
        spark.read.schema(schemas.TIME_OF_DAY).parquet(args.labels)
        if args.labels
        else build_lookup_df(spark)
    )
    return Enricher(
        spark.read.schema(schemas.IP_LOCATIONS).parquet(args.ranges), labels_df
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace, width: int = 60) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=width)


def _parser() -> argparse.ArgumentParser:
    stage_args = argparse.ArgumentParser(add_help=False)
    stage_args.add_argument("stage", help="the folder that the JSON files arrive in")
    prefix_args = argparse.ArgumentParser(add_help=False)
    prefix_args.add_argument(
        "--prefix",
        default="",
        help="only files whose path in the stage starts like this",
    )
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument("table", help="the folder of a stored table")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many rows to show"
    )
    enrichment_args = argparse.ArgumentParser(add_help=False)
    enrichment_args.add_argument("ranges", help="the address ranges, as Parquet")
    enrichment_args.add_argument(
        "tables", help="the folder that holds the job's stored tables"
    )
    enrichment_args.add_argument(
        "--labels", help="hour labels as Parquet, in place of the standard ones"
    )
    enrichment_args.add_argument(
        "--grain",
        choices=("day", "month"),
        default="day",
        help="of a new enriched table",
    )
    source_args = argparse.ArgumentParser(add_help=False)
    named_path_kwargs = {"action": "append", "default": [], "metavar": "NAME=PATH"}
    source_args.add_argument(
        "--data-dir",
        help="a folder of input tables, to be offered to SQL under their names",
    )
    source_args.add_argument(
        "--table",
        dest="tables",
        help="offer a stored table to SQL",
        **named_path_kwargs,
    )
    source_args.add_argument(
        "--stage",
        dest="stages",
        help="offer a stage folder to SQL",
        **named_path_kwargs,
    )
    source_args.add_argument(
        "--prefix", default="", help="only staged files whose path starts like this"
    )

    parser = argparse.ArgumentParser(prog="daypart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("queries", _queries)
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument("name")
    query_parser.add_argument("data_dir", help="the folder of input tables")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    add_command("sql", _sql, source_args, output_args).add_argument("statement")
    add_command("clone", _clone, table_args).add_argument(
        "backup", help="the folder of the copy"
    )
    update_parser = add_command("update", _update, table_args, source_args)
    update_parser.add_argument(
        "--set",
        action="append",
        required=True,
        metavar="COLUMN=SQL",
        help="a new value",
    )
    update_parser.add_argument(
        "--on",
        action="append",
        default=[],
        metavar="SOURCE_COLUMN=COLUMN",
        help="part of the key",
    )
    exclusive_group = update_parser.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument(
        "--where", metavar="SQL", help="a condition on the table's rows"
    )
    exclusive_group.add_argument(
        "--source", metavar="SQL", help="a query whose keys the rows must match"
    )
    add_command("delete", _delete, table_args, source_args).add_argument(
        "--where", required=True, metavar="SQL"
    )
    add_command("truncate", _truncate, table_args)
    insert_parser = add_command("insert", _insert, table_args, source_args)
    insert_parser.add_argument(
        "--key",
        action="append",
        default=[],
        metavar="COLUMN",
        help="skip keys that are stored",
    )
    exclusive_group = insert_parser.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument(
        "--source", metavar="SQL", help="a query with columns named as the table's"
    )
    exclusive_group.add_argument("--json", metavar="TEXT", help="one record")
    add_command("inspect", _inspect, stage_args, prefix_args, output_args).add_argument(
        "report", choices=_STAGE_REPORTS
    )
    load_parser = add_command("load", _load, stage_args, table_args, prefix_args)
    load_parser.add_argument(
        "--landing", action="store_true", help="store typed fields with file lineage"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any file is malformed"
    )
    build_parser = add_command("build", _build, stage_args, enrichment_args)
    build_parser.add_argument(
        "--prefix",
        action="append",
        help="a feed's prefix in the stage; may be repeated",
    )
    refresh_parser = add_command(
        "refresh", _refresh, stage_args, enrichment_args, prefix_args
    )
    refresh_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running, such as every 300"
    )
    refresh_parser.add_argument(
        "--full-history", action="store_true", help="merge all raw records every time"
    )
    add_command("status", _status, stage_args, table_args, prefix_args, output_args)
    add_command("runs", _runs, table_args, output_args)
    add_command("repair", _repair, stage_args, table_args, prefix_args)
    stream_parser = add_command("stream", _stream, table_args, output_args)
    stream_parser.add_argument("name")
    stream_parser.add_argument("action", choices=("peek", "reset", "drop"))
    add_command("rejected", _rejected, table_args, output_args)
    add_command("show", _show, table_args, output_args)
    compact_parser = add_command("compact", _compact, table_args, output_args)
    compact_parser.add_argument(
        "--grain", choices=("day", "month"), help="the period that a new folder covers"
    )
    return parser
