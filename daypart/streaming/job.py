"""A Structured Streaming query that can be run on demand or on an interval, paused and resumed."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daypart.sources.table import CommitMetadata, Table

FIVE_MINUTES = 300

# Callback that atomically commits a batch of rows and the given metadata to a table.
Write = Callable[[DataFrame, CommitMetadata], object]


class StreamJob:
    """Calls ``process_batch`` on each micro-batch of ``stream_df``. All progress is stored in ``checkpoint_dir``."""

    def __init__(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        checkpoint_dir: str,
    ):
        self._stream = stream_df
        self._handle = process_batch
        self._checkpoint = checkpoint_dir
        self._query: StreamingQuery | None = None
        self._every_seconds = FIVE_MINUTES

    @property
    def state(self) -> str:
        """The job state: ``running``, ``paused`` or ``failed``."""
        if self._query is not None and self._query.isActive:
            return "running"
        return (
            "paused"
            if self._query is None or self._query.exception() is None
            else "failed"
        )

    @property
    def next_run(self) -> datetime | None:
        """The next trigger time, or None if not running. Spark aligns triggers to multiples of the interval."""
        if self.state != "running":
            return None
        elapsed_intervals = datetime.now(UTC).timestamp() // self._every_seconds
        return datetime.fromtimestamp(
            (elapsed_intervals + 1) * self._every_seconds, UTC
        )

    def run_once(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def resume(self, every_seconds: int = FIVE_MINUTES) -> None:
        """Run in the background, immediately and then at each interval. A run with no new input is a no-op."""
        self._start(processingTime=f"{every_seconds} seconds")
        self._every_seconds = every_seconds

    def pause(self) -> None:
        """Stop the query. An interrupted batch is replayed on restart."""
        if self._query is not None:
            self._query.stop()

    def wait(self, timeout_seconds: float) -> bool:
        """Return whether the job stops within the timeout. Raise the query's exception if it failed."""
        return self._query is None or self._query.awaitTermination(timeout_seconds)

    def wait_for_first_run(self) -> None:
        """Block until a resumed job has processed the data available at startup."""
        while not self.wait(0.05):
            if self._query.recentProgress and not self._query.status["isTriggerActive"]:
                return

    def _start(self, **trigger_options: object) -> StreamingQuery:
        if self.state == "running":
            raise RuntimeError(f"The job at {self._checkpoint} is running already")
        writer = self._stream.writeStream.foreachBatch(self._handle).trigger(
            **trigger_options
        )
        self._query = writer.option("checkpointLocation", self._checkpoint).start()
        return self._query


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, to drive jobs that run purely on a schedule."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def create_scheduled_job(
    table: Table, name: str, action: Callable[[], object]
) -> StreamJob:
    """Create a job, checkpointed under ``table``, that calls ``action`` on every trigger."""
    return StreamJob(
        create_tick_stream(table.spark),
        lambda tick_df, batch_id: action(),
        table.checkpoint_folder(name),
    )


def create_exactly_once_job(
    stream_df: DataFrame, table: Table, name: str, write_batch: Write
) -> StreamJob:
    """Create a job that writes each micro-batch to ``table`` exactly once.

    Spark replays a batch if the query stops between the write and the checkpoint. To make this idempotent,
    ``write_batch`` must commit the batch ID metadata it receives with its rows; committed batches are then skipped.
    """
    batch_id_key = f"batch/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes.get(batch_id_key, -1) < batch_id:
            write_batch(batch_df, {batch_id_key: batch_id})

    return StreamJob(stream_df, process_batch, table.checkpoint_folder(name))
