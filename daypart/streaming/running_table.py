"""Summary tables maintained incrementally from batches of events.

Events can arrive weeks late and must still be counted, so no watermark could safely evict Spark's streaming state.
The state is kept in the table instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daypart.sources.table import CommitMetadata, Table

_PENDING_BATCHES_KEY = "waiting_batches"
_COMPACTED_BYTES_KEY = "combined_bytes"


@dataclass(frozen=True)
class SummarySpec:
    """Defines how to map events to partial aggregates and how to merge those aggregates.

    Both functions return the columns of ``schema``, by position. ``combine`` must be associative and commutative,
    so the result does not depend on how its input was batched or previously combined.
    """

    schema: StructType
    from_events: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


class IncrementalSummaryTable:
    """Upserts batches into a summary table.

    A table of up to ``rewrite_bytes`` is rewritten on every batch. That is too expensive for larger tables,
    so each batch's partial aggregates are appended and merged on read. The table is rewritten once the
    appended data reaches a quarter of its size or ``max_waiting`` batches.
    """

    def __init__(
        self,
        table: Table,
        spec: SummarySpec,
        rewrite_bytes: int = 256 << 20,
        max_waiting: int = 288,
    ):
        self.table, self._summary = table, spec
        self._rewrite_bytes = rewrite_bytes
        self._max_waiting = max_waiting

    def read(self) -> DataFrame:
        """Return the summary of all batches processed so far."""
        return (
            self._combine(self.table.read())
            if self._waiting_batches()
            else self.table.read()
        )

    def upsert(
        self, events_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Merge a batch of events into the summary."""
        partial_df = self._summary.from_events(events_df).toDF(
            *self._summary.schema.names
        )
        metadata = dict(metadata or {})
        if self._rewrite_is_due():
            self.table.overwrite(
                self._combine(self.table.read().unionByName(partial_df)),
                metadata | {_PENDING_BATCHES_KEY: 0},
            )
        else:
            compaction_stats = {
                _PENDING_BATCHES_KEY: self._waiting_batches() + 1,
                _COMPACTED_BYTES_KEY: self._combined_bytes(),
            }
            self.table.append(self._combine(partial_df), metadata | compaction_stats)

    def _waiting_batches(self) -> int:
        return self.table.notes.get(_PENDING_BATCHES_KEY, 0)

    def _combine(self, df: DataFrame) -> DataFrame:
        return self._summary.combine(df).toDF(*self._summary.schema.names)

    def _combined_bytes(self) -> int:
        return (
            self.table.notes[_COMPACTED_BYTES_KEY]
            if self._waiting_batches()
            else self.table.size_bytes
        )

    def _rewrite_is_due(self) -> bool:
        size_bytes = self.table.size_bytes
        within_rewrite_limit = size_bytes <= max(
            self._rewrite_bytes, 4 * (size_bytes - self._combined_bytes())
        )
        return within_rewrite_limit or self._waiting_batches() >= self._max_waiting
