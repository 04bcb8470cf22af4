"""Append-only table storage on partitioned Parquet.

    <table>/data/write_id=7/load_batch_id=7/period=2024-09-01/*.parquet

Spark handles partition discovery and pruning, so there is no manifest. ``load_batch_id`` identifies the commit that
inserted a row and is preserved across rewrites, so a consumer only needs to store one offset. Each write goes to a
hidden staging directory containing a constant-size commit marker, and is committed by renaming that directory.

Spark's overwrite mode would delete files, which this library never does. Instead, obsolete rows are excluded by a
partition filter or, after an update or delete, by an anti join against the replaced file names. See ``upkeep`` for
what a retention job may remove. A table supports a single writer and any number of readers.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from daypart.functions.clock import to_utc_ntz
from daypart.operators.frames import never_broadcast
from daypart.schemas import TIMESTAMP_LTZ, LOAD_HISTORY, NUMBER, TEXT, build_schema
from daypart.session import checkpoint_to_shared_dir, fits_broadcast
from daypart.sources.folders import FileSystem, escape_glob

Grain = Literal["day", "month"]
Transform = Callable[[DataFrame], DataFrame]

# Small key-value metadata stored with a commit, such as the last batch it includes.
CommitMetadata = Mapping[str, Any]

# Schema metadata key for the maximum length of a string column, in characters.
MAX_LENGTH = "max_length"

BATCH_ID_COLUMN = "load_batch_id"

# Column holding per-file load history entries. These are stored as batch 0, which table reads exclude.
LOAD_ENTRY = "load_entry"
_HISTORY_BATCH_ID = 0

# Compaction reassigns rows to the table's initial batch.
_FIRST_BATCH_ID = 1

# Length of the date string prefix used as the partition value for each grain.
_PERIOD_LENGTH = {None: 0, "month": len("2024-09"), "day": len("2024-09-01")}
_ANY_PERIOD = "all"

_PARTITION_SCHEMA = build_schema(write_id=NUMBER, load_batch_id=NUMBER, period=TEXT)
_FILE_KEY_COLUMNS = [*_PARTITION_SCHEMA.names, "_file_name"]
_BYTES_PER_FILE_NAME = 200
_MAX_FILE_NAMES_PER_FILTER = 1000


@dataclass(frozen=True)
class _Marker:
    """Commit marker with the table state at ``version``. Integer fields before ``replaced_files`` are versions."""

    schema: dict
    time_column: str | None
    grain: Grain | None
    version: int
    emptied_in: int
    rows_from: int
    history_from: int
    last_append: int = 0
    compacted_through: int = _FIRST_BATCH_ID
    replaced_in: int = 0
    replaced_files: int = 0
    size_bytes: int = 0
    notes: dict = field(default_factory=dict)
    draft: str = ""

    def next(self, metadata: CommitMetadata | None = None, **changes: Any) -> "_Marker":
        staging_dir = f"data/_draft-{uuid.uuid4().hex}"
        return replace(
            self,
            version=self.version + 1,
            draft=staging_dir,
            notes={**self.notes, **(metadata or {})},
            **changes,
        )

    def without_older_rows(self) -> "_Marker":
        return replace(
            self, rows_from=self.version, replaced_in=0, replaced_files=0, size_bytes=0
        )

    def period(self, grain: Grain | None) -> Column:
        if grain is None:
            return F.lit(_ANY_PERIOD)
        is_ltz = (
            StructType.fromJson(self.schema)[self.time_column].dataType == TIMESTAMP_LTZ
        )
        timestamp = to_utc_ntz(self.time_column) if is_ltz else F.col(self.time_column)
        return F.coalesce(
            timestamp.cast("date").cast("string").substr(1, _PERIOD_LENGTH[grain]),
            F.lit("undated"),
        )


class Table:
    """A versioned Parquet table at ``path``. Every call uses the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.root
        self._last_seen: _Marker | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rows: DataFrame | None = None,
        *,
        time_column: str | None = None,
        grain: Grain | None = None,
        if_exists: Literal["fail", "keep", "replace"] = "fail",
    ) -> "Table":
        """Create a table, optionally populated with ``rows``. If ``grain`` is set, partition by ``time_column``."""
        table = cls(spark, path)
        version = max(table.writes(), default=0)
        if version and if_exists == "fail":
            raise FileExistsError(f"There is a table at {path} already")
        if reserved := {*_FILE_KEY_COLUMNS, LOAD_ENTRY} & {
            name.lower() for name in schema.names
        }:
            raise ValueError(f"A table cannot have a column called {min(reserved)}")
        if not version or if_exists == "replace":
            initial_marker = _Marker(
                schema.jsonValue(),
                time_column,
                time_column and grain,
                version,
                *[version + 1] * 3,
            )
            table._add(rows, initial_marker.next())
        return table

    def exists(self) -> bool:
        return bool(self.writes())

    def writes(self) -> list[int]:
        """Return the sorted IDs of the committed writes still on disk."""
        name_parts = (name.partition("=") for name in self.files.children("data"))
        return sorted(int(value) for key, _, value in name_parts if key == "write_id")

    @property
    def version(self) -> int:
        """The ID of the latest committed write."""
        return self._marker().version

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._marker().schema)

    @property
    def time_column(self) -> str | None:
        return self._marker().time_column

    @property
    def grain(self) -> Grain | None:
        return self._marker().grain

    @property
    def notes(self) -> CommitMetadata:
        return self._marker().notes

    @property
    def size_bytes(self) -> int:
        """The on-disk size of the data, as measured at insert time."""
        return self._marker().size_bytes

    def period(self, grain: Grain) -> Column:
        """Return an expression for a row's day or month partition value."""
        return self._marker().period(grain)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally pruned to the partitions that may contain ``days``."""
        return self._rows(self._marker(), _build_period_filter(days)).drop(
            *_FILE_KEY_COLUMNS
        )

    def added(self, after_version: int, end_version: int) -> DataFrame:
        """Return the rows inserted in ``(after_version, end_version]``, without listing files of older writes."""
        marker = self._marker()
        if 0 < after_version < marker.compacted_through:
            raise ValueError(
                f"The batches of {self.path} up to {marker.compacted_through} have been joined into one"
            )
        return self._rows(
            marker,
            F.col(BATCH_ID_COLUMN).between(after_version + 1, end_version),
            after_version + 1,
        ).drop(*_FILE_KEY_COLUMNS)

    def has_added(self, after_version: int) -> bool:
        """Return whether any rows were inserted after ``after_version``. Rewrites do not count as inserts."""
        marker = self._marker()
        if marker.last_append <= after_version:
            return False
        return (
            0 < after_version < marker.compacted_through
            or not self.added(after_version, marker.version).isEmpty()
        )

    def load_history(self) -> DataFrame | None:
        """Return the load history since the table was created or last truncated, or None if there is none."""
        marker = self._marker()
        if LOAD_ENTRY not in marker.notes:
            return None
        entries_df = self._scan(
            build_schema(load_entry=LOAD_HISTORY), marker, marker.history_from
        )
        return entries_df.filter(F.col(BATCH_ID_COLUMN) == _HISTORY_BATCH_ID).select(
            f"{LOAD_ENTRY}.*"
        )

    def append(
        self, rows: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Append rows, matching columns by position, and return them as read back from the table."""
        marker = self._marker().next(metadata)
        self._add(rows, marker)
        return self.added(marker.version - 1, marker.version)

    def append_load(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], object] = lambda entries_df: None,
    ) -> None:
        """Append data rows, matched by column name, and history entries (non-null ``LOAD_ENTRY``) in one commit.

        ``validate`` receives the staged entries and may raise to abort the load. Without entries, nothing is committed.
        """
        marker = self._marker().next({LOAD_ENTRY: True})
        batch_id = F.when(F.col(LOAD_ENTRY).isNull(), marker.version).otherwise(
            _HISTORY_BATCH_ID
        )
        entry = F.col(LOAD_ENTRY).withField(
            BATCH_ID_COLUMN, F.lit(marker.version).cast("long")
        )
        self._write(
            rows.withColumns({BATCH_ID_COLUMN: batch_id, LOAD_ENTRY: entry}),
            marker,
            marker.grain,
        )
        history_dir = f"{marker.draft}/{BATCH_ID_COLUMN}={_HISTORY_BATCH_ID}"
        if self.files.exists(history_dir):
            reader = self.spark.read.schema(build_schema(load_entry=LOAD_HISTORY))
            validate(
                reader.parquet(escape_glob(f"{self.path}/{history_dir}")).select(
                    f"{LOAD_ENTRY}.*"
                )
            )
            self._complete(self._counting_added_rows(marker))

    def overwrite(
        self, rows: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Atomically replace the table's contents. ``rows`` may be derived from the table itself.

        Change streams see all of the new rows as inserts.
        """
        self._add(rows, self._marker().next(metadata).without_older_rows())

    def truncate(self) -> None:
        """Remove all rows and reset the load history and streaming progress, keeping the schema."""
        partition_options = {"time_column": self.time_column, "grain": self.grain}
        Table.create(
            self.spark, self.path, self.schema, **partition_options, if_exists="replace"
        )

    def clone(self, path: str) -> "Table":
        """Deep clone the table to ``path``, which must not already contain a table."""
        return Table.create(
            self.spark,
            path,
            self.schema,
            self.read(),
            time_column=self.time_column,
            grain=self.grain,
        )

    def rewrite(
        self,
        find_matches: Transform,
        transform: Transform,
        days: Iterable[str] | None = None,
    ) -> int:
        """Apply ``transform`` to the files with rows selected by ``find_matches``, and return the matched row count.

        Both callbacks must preserve the extra file key columns. Rows keep their consumed or pending status.
        Once most files on disk have been replaced, the rest are rewritten too, so reads can skip all older files.
        """
        previous = self._marker()
        files_df = checkpoint_to_shared_dir(
            find_matches(self._rows(previous, _build_period_filter(days)))
            .groupBy(_FILE_KEY_COLUMNS)
            .count()
        )
        file_sample = files_df.coalesce(1).take(_MAX_FILE_NAMES_PER_FILTER + 1)
        if not file_sample:
            return 0
        if len(file_sample) <= _MAX_FILE_NAMES_PER_FILTER:
            file_count = len(file_sample)
            match_count = sum(file["count"] for file in file_sample)
            file_names, periods = (
                list({file[key] for file in file_sample})
                for key in ("_file_name", "period")
            )
            scan_filter = F.col("_metadata.file_name").isin(file_names) & F.col(
                "period"
            ).isin(periods)
        else:
            (file_count, match_count), scan_filter = files_df.agg(
                F.count("*"), F.sum("count")
            ).first(), _build_period_filter(days)

        marker = previous.next()
        files_df = self._sized(files_df.select(_FILE_KEY_COLUMNS), file_count)
        df = transform(
            self._rows(previous, scan_filter).join(
                files_df, _FILE_KEY_COLUMNS, "left_semi"
            )
        )
        other_file_count = (
            len(self._scan(self.schema, previous, previous.rows_from).inputFiles())
            - file_count
        )
        if 2 * other_file_count <= 3 * previous.replaced_files:
            df = (
                df.unionByName(
                    self._rows(previous).join(files_df, _FILE_KEY_COLUMNS, "left_anti")
                )
                if other_file_count
                else df
            )
            marker = replace(
                marker.without_older_rows(), size_bytes=previous.size_bytes
            )
        else:
            marker = replace(
                marker,
                replaced_in=marker.version,
                replaced_files=previous.replaced_files + file_count,
            )
        self._write(df, marker, marker.grain)
        if marker.replaced_in:
            replaced_df = (
                files_df.union(self._replaced(previous))
                if previous.replaced_in
                else files_df
            )
            replaced_df.hint("rebalance").write.parquet(
                f"{self.path}/{marker.draft}/_replaced/files"
            )
        self._complete(marker)
        return match_count

    def compact(self, end_batch_id: int, grain: Grain | None = None) -> int:
        """Compact the uncompacted batches up to ``end_batch_id``, and return the number of files replaced.

        A ``grain`` coarser than the table's merges files across periods. A finer one becomes the table's new grain
        and triggers a full rewrite.
        """
        previous = self._marker()
        end_batch_id = max(
            min(end_batch_id, previous.last_append), previous.compacted_through
        )
        marker = previous.next(compacted_through=end_batch_id)
        grain = grain or previous.grain
        if _PERIOD_LENGTH[grain] > _PERIOD_LENGTH[previous.grain]:
            df = self._rows(previous)
            marker = replace(
                marker.without_older_rows(), grain=grain, size_bytes=previous.size_bytes
            )
        else:
            df = self._rows(
                previous,
                F.col(BATCH_ID_COLUMN).between(
                    previous.compacted_through + 1, end_batch_id
                ),
                previous.compacted_through + 1,
            )
        file_count = df.select(_FILE_KEY_COLUMNS).distinct().count()
        if file_count > 1 or marker.grain != previous.grain:
            df = df.withColumn(
                BATCH_ID_COLUMN,
                F.when(
                    F.col(BATCH_ID_COLUMN) > end_batch_id, F.col(BATCH_ID_COLUMN)
                ).otherwise(_FIRST_BATCH_ID),
            )
            if (history_df := self.load_history()) is not None:
                entries_df = history_df.select(
                    F.struct("*").alias(LOAD_ENTRY),
                    F.lit(_HISTORY_BATCH_ID).alias(BATCH_ID_COLUMN),
                )
                df = df.unionByName(entries_df, allowMissingColumns=True)
            self._write(
                df if grain else df.hint("rebalance", BATCH_ID_COLUMN), marker, grain
            )
            self._complete(replace(marker, history_from=marker.version))
            return file_count
        return 0

    def unused_paths(self) -> DataFrame:
        """Return the ``path`` of each unreferenced write directory and each replaced file in the remaining ones."""
        marker = self._marker()
        active_ids = {
            row.write_id
            for row in self._rows(marker).select("write_id").distinct().collect()
        }
        retain_from = (
            marker.history_from if LOAD_ENTRY in marker.notes else marker.version
        )
        unused_ids = [
            n
            for n in self.writes()
            if n < retain_from and n != marker.replaced_in and n not in active_ids
        ]
        paths_df = self.spark.createDataFrame(
            [(self._folder(n),) for n in unused_ids], build_schema(path=TEXT)
        )
        if not marker.replaced_in:
            return paths_df
        file_path = F.format_string(
            f"%s/data/write_id=%d/{BATCH_ID_COLUMN}=%d/period=%s/%s",
            F.lit(self.path),
            *_FILE_KEY_COLUMNS,
        )
        return paths_df.union(
            self._replaced(marker)
            .filter(~F.col("write_id").isin(unused_ids))
            .select(file_path)
        )

    def checkpoint_folder(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job on this table. It changes when the table is truncated."""
        return f"{self.path}/checkpoints/{self._marker().emptied_in}/{job_name}"

    def _marker(self) -> _Marker:
        marker = self._last_seen
        version = max(self.writes(), default=0)
        if not version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if marker is None or marker.version != version:
            marker = self._last_seen = _Marker(
                **self.files.read_json(f"data/write_id={version}/_marker.json")
            )
        return marker

    def _folder(self, write_id: int) -> str:
        return f"{self.path}/data/write_id={write_id}"

    def _scan(
        self, schema: StructType, marker: _Marker, min_write_id: int
    ) -> DataFrame:
        write_ids = (
            n
            for n in self.writes()
            if min(min_write_id, marker.version) <= n <= marker.version
        )
        reader = self.spark.read.schema(
            StructType([*schema, *_PARTITION_SCHEMA])
        ).option("basePath", f"{self.path}/data")
        return reader.parquet(*(escape_glob(self._folder(n)) for n in write_ids))

    def _rows(
        self, marker: _Marker, scan_filter: Column | None = None, min_write_id: int = 0
    ) -> DataFrame:
        """Return the current rows that match a partition or file filter, including the file key columns."""
        is_current = (F.col(BATCH_ID_COLUMN) == _FIRST_BATCH_ID) | (
            F.col(BATCH_ID_COLUMN) > marker.compacted_through
        )
        df = self._scan(
            StructType.fromJson(marker.schema),
            marker,
            max(min_write_id, marker.rows_from),
        )
        df = df.filter(is_current if scan_filter is None else is_current & scan_filter)
        df = df.withColumn("_file_name", F.col("_metadata.file_name"))
        if marker.replaced_in:
            return df.join(
                self._sized(self._replaced(marker), marker.replaced_files),
                _FILE_KEY_COLUMNS,
                "left_anti",
            )
        return df

    def _replaced(self, marker: _Marker) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*_PARTITION_SCHEMA, StructField("_file_name", TEXT)])
        )
        return reader.parquet(
            escape_glob(f"{self._folder(marker.replaced_in)}/_replaced/files")
        )

    def _sized(self, files_df: DataFrame, file_count: int) -> DataFrame:
        can_broadcast = fits_broadcast(self.spark, file_count * _BYTES_PER_FILE_NAME)
        return F.broadcast(files_df) if can_broadcast else never_broadcast(files_df)

    def _add(self, rows: DataFrame | None, marker: _Marker) -> None:
        if rows is not None:
            self._write(
                rows.toDF(*StructType.fromJson(marker.schema).names),
                marker,
                marker.grain,
            )
        self._complete(self._counting_added_rows(marker))

    def _counting_added_rows(self, marker: _Marker) -> _Marker:
        if not self.files.exists(
            batch_dir := f"{marker.draft}/{BATCH_ID_COLUMN}={marker.version}"
        ):
            return marker
        return replace(
            marker,
            last_append=marker.version,
            size_bytes=marker.size_bytes + self.files.size(batch_dir),
        )

    def _write(self, rows: DataFrame, marker: _Marker, grain: Grain | None) -> None:
        """Write rows to the staging directory, as a new batch unless they already have batch IDs."""
        internal_columns = [
            name for name in (LOAD_ENTRY, BATCH_ID_COLUMN) if name in rows.columns
        ]
        rows = rows.select(
            *map(_conform_column, StructType.fromJson(marker.schema)), *internal_columns
        )
        path = f"{self.path}/{marker.draft}"
        partition_columns = [BATCH_ID_COLUMN, "period"]
        if not internal_columns:
            path = f"{path}/{BATCH_ID_COLUMN}={marker.version}"
            partition_columns = ["period"]
            if grain is None:
                return rows.write.parquet(f"{path}/period={_ANY_PERIOD}")
        rows = rows.withColumn("period", marker.period(grain))
        if grain:
            # Rebalancing splits skewed partitions and coalesces small ones; sorting lets time filters skip row groups.
            rows = rows.hint("rebalance", *partition_columns).sortWithinPartitions(
                *partition_columns, marker.time_column
            )
        return rows.write.parquet(path, partitionBy=partition_columns)

    def _complete(self, marker: _Marker) -> None:
        """Commit the staging directory. If a concurrent writer took this version first, leave it hidden and raise."""
        commit_dir = f"data/write_id={marker.version}"
        self.files.write_json(f"{marker.draft}/_marker.json", asdict(marker))
        if not self.files.exists(commit_dir):
            self.files.rename(marker.draft, commit_dir)
        if self.files.read_json(f"{commit_dir}/_marker.json")["draft"] != marker.draft:
            raise RuntimeError(f"Another job has written to {self.path} meanwhile")


def _build_period_filter(days: Iterable[str] | None) -> Column | None:
    if days is None:
        return None
    periods = {
        day[:length] or _ANY_PERIOD
        for day in days
        for length in _PERIOD_LENGTH.values()
    }
    return F.expr("period IN ('{}')".format("', '".join(sorted(periods))))


def _conform_column(field: StructField) -> Column:
    value = F.col(field.name).cast(field.dataType)
    if max_length := field.metadata.get(MAX_LENGTH):
        length_error = F.raise_error(
            f"{field.name} takes at most {max_length} characters"
        )
        value = F.when(F.length(value) > max_length, length_error).otherwise(value)
    return value.alias(field.name)
