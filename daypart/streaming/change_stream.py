"""Change streams that track which inserted rows of a table each consumer has yet to process."""

from typing import Literal

from pyspark.sql import DataFrame

from daypart.sources.table import Table
from daypart.streaming.job import StreamJob, Write, create_scheduled_job


class ChangeStream:
    """A persisted offset into a table's ``load_batch_id``. Captures inserts only, not updates or deletes."""

    def __init__(self, table: Table, name: str):
        self.table = table
        self.name = name
        self._file = f"streams/{name}.json"

    @classmethod
    def create(
        cls,
        table: Table,
        name: str,
        after_version: int | None = None,
        if_exists: Literal["keep", "replace"] = "keep",
    ) -> "ChangeStream":
        """Track inserts from now on, or after ``after_version`` (0 for all rows). Replacing resets the offset."""
        stream = cls(table, name)
        if if_exists == "replace" or not stream.exists():
            table.files.write_json(
                stream._file, table.version if after_version is None else after_version
            )
        return stream

    def exists(self) -> bool:
        return self._offset() is not None

    def drop(self) -> None:
        """Drop the stream so that it no longer blocks compaction."""
        self.table.files.write_json(self._file, None)

    @property
    def position(self) -> int:
        """The ID of the last consumed batch."""
        if (offset := self._offset()) is None:
            raise FileNotFoundError(
                f"{self.table.path} has no change stream {self.name}"
            )
        return offset

    def pending(self) -> DataFrame:
        """Return the unconsumed rows without advancing the offset. Only their partitions are scanned."""
        return self.table.added(self.position, self.table.version)

    def has_data(self) -> bool:
        """Return whether any rows are pending."""
        return self.table.has_added(self.position)

    def consumed(self) -> DataFrame:
        """Return the rows at or before the current offset."""
        return self.table.added(0, self.position)

    def advance(self, version: int) -> None:
        """Mark all batches up to and including ``version`` as consumed."""
        if version > self.position:
            self.table.files.write_json(self._file, version)

    def consume(self, target: Table, write_batch: Write) -> bool:
        """Write the pending rows to ``target`` exactly once, and return whether there were any.

        The write and the offset update are not atomic, so ``write_batch`` must commit the metadata it receives with
        its rows. After a crash between the two steps, the offset is recovered from the target's commit metadata.
        """
        offset_key = f"changes/{self.name}/{self.table.path}"
        start = max(self.position, target.notes.get(offset_key, 0))
        end = self.table.version
        if (
            has_pending := start < end
            and not (pending_df := self.table.added(start, end)).isEmpty()
        ):
            write_batch(pending_df, {offset_key: end})
        self.advance(end)
        return has_pending

    def consumer(self, target: Table, write_batch: Write) -> StreamJob:
        """Create a scheduled job that consumes the stream. A run with nothing pending reads no rows."""
        return create_scheduled_job(
            self.table,
            f"changes-{self.name}",
            lambda: self.consume(target, write_batch),
        )

    def _offset(self) -> int | None:
        return (
            self.table.files.read_json(self._file)
            if self.table.files.exists(self._file)
            else None
        )


def get_min_consumed_batch(table: Table) -> int:
    """Return the ID of the last batch consumed by all of the table's change streams."""
    names = (
        name.removesuffix(".json")
        for name in table.files.children("streams")
        if name.endswith(".json")
    )
    streams = (ChangeStream(table, name) for name in names)
    return min(
        (stream.position for stream in streams if stream.exists()),
        default=table.version,
    )
