"""Pipes that continuously ingest files as they arrive in a stage directory."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from daypart.plans.loading.loader import Loader, LoadReport
from daypart.sources.stage import FolderStage
from daypart.streaming.job import StreamJob, create_tick_stream


class Pipe(StreamJob):
    """Polls ``stage`` and ingests new files with ``loader``, regardless of their modification times.

    Each run lists the stage once, on the executors, and detects new files using only the table's load history. Spark's
    file source would track every file name on the driver, ignore hidden files, and never retry a corrected file.
    ``after_load`` is called with the report of every run, even if no files were loaded.
    """

    def __init__(
        self,
        stage: FolderStage,
        loader: Loader,
        after_load: Callable[[LoadReport], object] | None = None,
    ):
        self.stage = stage
        self.loader = loader
        self._after_load = after_load
        stage_hash = hashlib.sha256(
            f"{stage.root}/{stage.prefix}".encode()
        ).hexdigest()[:16]
        super().__init__(
            create_tick_stream(stage.spark),
            self._run,
            loader.table.checkpoint_folder(f"pipe-{stage_hash}"),
        )

    def queued_files(self) -> DataFrame:
        """Return the listing of staged files that are waiting to be loaded."""
        return self.loader.history.unseen(self.stage.listing(), self.stage.prefix)

    def _run(self, tick_df: DataFrame, batch_id: int) -> None:
        report = self.loader.load(self.stage)
        if self._after_load:
            self._after_load(report)
