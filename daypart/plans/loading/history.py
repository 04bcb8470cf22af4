"""Per-table history of loaded and rejected files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.operators.frames import never_broadcast, empty_dataframe
from daypart.operators.key_joins import prefilter_by_batch_keys
from daypart.schemas import TIMESTAMP_LTZ, LOAD_HISTORY
from daypart.sources.formats import OK
from daypart.sources.table import LOAD_ENTRY, Table

# Above this table size, prefilter the history by staged file name before the shuffle.
_LARGE_BYTES = 64 << 20

# Prefiltering collects a hash of every staged file name, so it only pays off with this many history entries per file.
_ENTRIES_PER_STAGED_FILE = 4


class LoadHistory:
    """Tracks a table's file loads. History entries are written atomically with the loaded rows.

    Truncating the table also clears its load history.
    """

    def __init__(self, table: Table):
        self._table = table

    def entries(self) -> DataFrame:
        """Return one row per file load attempt."""
        history_df = self._table.load_history()
        return (
            empty_dataframe(self._table.spark, LOAD_HISTORY)
            if history_df is None
            else history_df
        )

    def loaded(self) -> DataFrame:
        """Return the successfully loaded files, including those with no records."""
        return (
            self.entries()
            .filter(F.col("verdict") == OK)
            .select("log_file_name", "load_ltz", "row_count")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return (
            self.entries()
            .filter(F.col("verdict") != OK)
            .select("log_file_name", "load_ltz", "verdict")
        )

    def unseen(self, files_df: DataFrame, prefix: str = "") -> DataFrame:
        """Filter files under ``prefix`` to those that are new or have been modified since they were rejected."""
        if (history_df := self._table.load_history()) is None:
            return files_df
        seen_df = history_df.withColumnRenamed("log_file_name", "file_path").filter(
            F.col("file_path").startswith(prefix)
        )
        if self._table.size_bytes > _LARGE_BYTES:
            staged_count = files_df.count()
            if history_df.count() >= _ENTRIES_PER_STAGED_FILE * staged_count:
                seen_df = prefilter_by_batch_keys(
                    seen_df, files_df, staged_count, ["file_path"]
                )
        # Modification time precision varies by file system, so compare in milliseconds, which all support.
        modified_ms = F.unix_millis("modified_at")
        rejected_modified_ms = F.when(F.col("verdict") != OK, modified_ms).alias(
            "_rejected_copy"
        )
        attempts_df = seen_df.select(
            F.col("file_path").alias("_tried"), rejected_modified_ms
        )
        is_processed = F.col("_rejected_copy").isNull() | (
            F.col("_rejected_copy") == modified_ms
        )
        is_same_path = F.col("file_path") == F.col("_tried")
        return files_df.join(
            never_broadcast(attempts_df), is_same_path & is_processed, "left_anti"
        )

    def adopt(self, file_loads: DataFrame) -> None:
        """Import an external load history so that its files are not loaded again."""
        status_columns = F.lit(OK).alias("verdict"), F.lit(None).cast(
            TIMESTAMP_LTZ
        ).alias("modified_at")
        entry = F.struct(
            "log_file_name", "load_ltz", "row_count", *status_columns
        ).alias(LOAD_ENTRY)
        null_columns = (F.lit(None).alias(name) for name in self._table.schema.names)
        self._table.append_load(file_loads.select(*null_columns, entry))
