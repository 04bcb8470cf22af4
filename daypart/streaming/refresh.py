"""Scheduled and event-driven jobs that refresh the enriched table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.loading.loader import (
    Loader,
    LoadReport,
    landing_columns,
    raw_columns,
)
from daypart.plans.refresh.jobs import merge_events, merge_raw
from daypart.schemas import TIMESTAMP_LTZ, LANDING
from daypart.sources.stage import FolderStage
from daypart.sources.table import BATCH_ID_COLUMN, CommitMetadata, Table
from daypart.streaming.change_stream import ChangeStream
from daypart.streaming.job import FIVE_MINUTES, StreamJob, create_scheduled_job
from daypart.streaming.pipe import Pipe
from daypart.streaming.runs import RunHistory

STREAM_NAME = "enrichment"


class HistoryMerge:
    """Merges the full history of a raw or landing table on every run.

    This backfills events that a newer IP range table can geolocate, but the cost grows with the history, and rows
    with a null key column are reinserted on every run. ``ChangeMerge`` avoids both drawbacks.
    """

    def __init__(
        self,
        source: Table,
        target: Table,
        enricher: Enricher,
        columns: Sequence[str] | None = None,
    ):
        self._source = source
        self._enriched = target
        self._enricher = enricher
        self._columns = columns
        self._note = f"history/{source.path}"

    @cached_property
    def job(self) -> StreamJob:
        """The scheduled job that runs this merge."""
        return create_scheduled_job(self._source, "history-merge", self.run_if_behind)

    @property
    def merged_version(self) -> int:
        """The source version covered by the last committed merge."""
        return self._enriched.notes.get(self._note, 0)

    def run_once(self) -> int:
        """Run the merge and return the number of rows inserted."""
        version = self._source.version
        merge_fn = merge_events if self._source.schema == LANDING else merge_raw
        source_df = self._source.added(0, version)
        return merge_fn(
            self._enriched,
            source_df,
            self._enricher,
            self._columns,
            {self._note: version},
        )

    def run_if_behind(self) -> int:
        """Merge only if the source has new rows since the last merge. Compactions and reruns do not count."""
        return self.run_once() if self._source.has_added(self.merged_version) else 0

    def cut_over(self) -> "ChangeMerge":
        """Stop this job, run a final merge, and return the ``ChangeMerge`` that replaces it for the landing table.

        The change stream starts at exactly the last merged version, so loading can continue during the cutover.
        """
        self.job.pause()
        if not ChangeStream(self._source, STREAM_NAME).exists():
            self.run_if_behind()
        change_stream = ChangeStream.create(
            self._source, STREAM_NAME, after_version=self.merged_version
        )
        return ChangeMerge(change_stream, self._enriched, self._enricher)


class ChangeMerge:
    """Incrementally enriches and merges the landing rows pending in a change stream."""

    def __init__(self, change_stream: ChangeStream, target: Table, enricher: Enricher):
        self.changes = change_stream
        self._enriched = target
        self._enricher = enricher
        self.rows_inserted = 0

    @cached_property
    def job(self) -> StreamJob:
        """The scheduled job that runs this merge."""
        return self.changes.consumer(self._enriched, self._merge)

    def run_once(self) -> bool:
        """Merge the pending rows and return whether there were any. If not, the enriched table is not scanned."""
        return self.changes.consume(self._enriched, self._merge)

    def _merge(self, pending_df: DataFrame, notes: CommitMetadata) -> None:
        self.rows_inserted += merge_events(
            self._enriched, pending_df, self._enricher, notes=notes
        )


class ContinuousRefresh(ABC):
    """Runs a pipe and merges after each load. Runs, pauses and resumes are recorded in ``runs``."""

    def __init__(self, stage: FolderStage, loader: Loader):
        self.pipe = Pipe(stage, loader, self._after_load)
        self.runs = RunHistory(loader.table)

    def run_once(self) -> None:
        """Load any new files, then merge once."""
        self.pipe.run_once()

    def resume(self, every_seconds: int = FIVE_MINUTES) -> None:
        """Run in the background, immediately and then at each interval."""
        self.runs.record(
            "resume", "running", files_queued=self.pipe.queued_files().count()
        )
        self.pipe.resume(every_seconds)

    def pause(self) -> None:
        """Stop the job and record its state as paused or failed."""
        self.pipe.pause()
        self.runs.record(
            "pause", self.pipe.state, files_queued=self.pipe.queued_files().count()
        )

    def wait(self, seconds: float) -> bool:
        return self.pipe.wait(seconds)

    def status(self) -> DataFrame:
        """Return a one-row status snapshot for the ``loader``. Its backlog is the files not yet attempted."""
        backlog_df = self.pipe.queued_files().agg(
            F.count("*"), F.lit(None).cast("long")
        )
        return _get_job_status(
            "loader", self.pipe, backlog_df, self.pipe.loader.history.loaded()
        )

    @abstractmethod
    def _merge(self) -> int:
        """Merge any pending data and return the number of rows inserted."""

    def _after_load(self, report: LoadReport) -> None:
        self.runs.record("run", "running", report, rows_inserted=self._merge())


class ScheduledRefresh(ContinuousRefresh):
    """Loads new files into a raw table on a schedule and merges its full history once the load commits."""

    def __init__(
        self,
        stage: FolderStage,
        raw_table: Table,
        target: Table,
        enricher: Enricher,
        columns: Sequence[str] | None = None,
    ):
        super().__init__(stage, Loader(raw_table, raw_columns))
        self._history_merge = HistoryMerge(raw_table, target, enricher, columns)
        self._is_on_demand = False

    def run_once(self) -> None:
        """Load and merge immediately. An on-demand run merges even if there are no new files."""
        self._is_on_demand = True
        try:
            super().run_once()
        finally:
            self._is_on_demand = False

    def _merge(self) -> int:
        return (
            self._history_merge.run_once()
            if self._is_on_demand
            else self._history_merge.run_if_behind()
        )


class EventDrivenRefresh(ContinuousRefresh):
    """Loads incoming files into a landing table and incrementally merges the new rows via a change stream.

    Landing rows that predate the job's initial creation are not merged. To pause loading and merging
    independently, run a ``Pipe`` and a ``ChangeMerge.job`` instead.
    """

    def __init__(
        self, stage: FolderStage, landing: Table, target: Table, enricher: Enricher
    ):
        super().__init__(stage, Loader(landing, landing_columns))
        self.changes = ChangeStream.create(landing, STREAM_NAME)
        self._change_merge = ChangeMerge(self.changes, target, enricher)

    def status(self) -> DataFrame:
        """Return the loader status plus a ``merge`` row, whose backlog is the pending rows and their source files.

        ``last_load_ltz`` is the timestamp of the latest load that each job has processed.
        """
        backlog_df = self.changes.pending().agg(
            F.count_distinct("log_file_name"), F.count("*")
        )
        is_merged = (F.col(BATCH_ID_COLUMN) <= self.changes.position) & (
            F.col("row_count") > 0
        )
        merged_loads_df = self.pipe.loader.history.entries().filter(is_merged)
        return (
            super()
            .status()
            .union(_get_job_status("merge", self.pipe, backlog_df, merged_loads_df))
        )

    def _merge(self) -> int:
        previous_count = self._change_merge.rows_inserted
        self._change_merge.run_once()
        return self._change_merge.rows_inserted - previous_count


def _get_job_status(
    name: str, job: StreamJob, backlog_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    return backlog_df.toDF("files_queued", "rows_queued").select(
        F.lit(name).alias("job"),
        F.lit(job.state).alias("state"),
        "files_queued",
        "rows_queued",
        processed_df.agg(F.max("load_ltz")).scalar().alias("last_load_ltz"),
        F.lit(job.next_run).cast(TIMESTAMP_LTZ).alias("next_run_ltz"),
    )
