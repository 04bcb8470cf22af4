"""Load staged JSON files into a table idempotently."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import parse_event_time
from daypart.functions.strict_json import text_field
from daypart.plans.loading.history import LoadHistory
from daypart.sources.formats import OK, read_records
from daypart.sources.stage import Stage
from daypart.sources.table import LOAD_ENTRY, Table

log = logging.getLogger(__name__)

# Builds a table's columns, in schema order, from the staged ``record``, ``file_path``, ``row_no`` and load timestamp.
Projection = Callable[[Column], list[Column]]


def raw_columns(load_ltz: Column) -> list[Column]:
    """Return the raw table projection: the full record as a single column."""
    return [F.col("record").alias("raw_log")]


def landing_columns(load_ltz: Column) -> list[Column]:
    """Return the landing table projection: file lineage, load timestamp and typed fields."""
    return [
        F.col("file_path").alias("log_file_name"),
        F.col("row_no").alias("log_file_row_id"),
        load_ltz.alias("load_ltz"),
        parse_event_time(text_field("record", "datetime_iso8601")).alias(
            "datetime_iso8601"
        ),
        *(
            text_field("record", name).alias(name)
            for name in ("user_event", "user_login", "ip_address")
        ),
    ]


def current_load_timestamp() -> Column:
    """Return the current time in whole seconds as a literal, so a load's rows and history share one timestamp."""
    return F.lit(datetime.now(UTC).replace(microsecond=0)).cast("timestamp_ltz")


@dataclass(frozen=True)
class LoadReport:
    files_loaded: int = 0
    files_rejected: int = 0
    rows_loaded: int = 0


class MalformedFilesError(ValueError):
    """Raised when a strict load finds malformed files. Nothing from that batch is committed."""


class Loader:
    """Loads files into ``table`` through a projection.

    A malformed file is rejected in full and recorded in ``history.rejected()``, while the other files still load.
    In ``strict`` mode it fails the load instead, and nothing from its batch is committed.
    """

    def __init__(self, table: Table, projection: Projection, strict: bool = False):
        self.table = table
        self.history = LoadHistory(table)
        self._projection = projection
        self._strict = strict

    def load(self, stage: Stage) -> LoadReport:
        """Load new staged files, skipping previously loaded files without opening them.

        Each file is read, parsed and written once, and nothing is cached. A large backlog is committed in batches,
        so an interrupted load resumes after the last committed batch.
        """
        reports = [LoadReport()]
        for files in stage.batches(
            lambda listing_df: self.history.unseen(listing_df, stage.prefix)
        ):
            load_ltz = current_load_timestamp()
            is_file_entry = F.col("row_no").isNull()
            projected_df = read_records(files, keep_every_file=True).select(
                *self._projection(load_ltz),
                F.when(is_file_entry, _history_entry(load_ltz)),
            )
            batch_df = projected_df.toDF(*self.table.schema.names, LOAD_ENTRY)
            self.table.append_load(
                batch_df, lambda entries_df: reports.append(self._check(entries_df))
            )
        report = LoadReport(*map(sum, zip(*map(astuple, reports), strict=True)))
        log.log(
            logging.WARNING if report.files_rejected else logging.INFO,
            "%s: %s",
            self.table.path,
            report,
        )
        return report

    def _check(self, entries_df: DataFrame) -> LoadReport:
        is_ok = F.col("verdict") == OK
        counts = (
            F.count_if(is_ok),
            F.count_if(~is_ok),
            F.coalesce(F.sum("row_count"), F.lit(0)),
        )
        report = LoadReport(*entries_df.agg(*counts).first())
        if self._strict and report.files_rejected:
            first_rejected = entries_df.filter(~is_ok).orderBy("log_file_name").first()
            raise MalformedFilesError(
                f"{report.files_rejected} malformed file(s), such as {first_rejected.log_file_name}: {first_rejected.verdict}"
            )
        return report


def _history_entry(load_ltz: Column) -> Column:
    return F.struct(
        F.col("file_path").alias("log_file_name"),
        load_ltz.alias("load_ltz"),
        F.col("record_count").alias("row_count"),
        "verdict",
        "modified_at",
    )
