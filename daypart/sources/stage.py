"""Staging locations for log files awaiting ingestion. Files are identified by their path relative to the stage."""

import copy
import math
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from daypart import schemas
from daypart.operators.frames import broadcast_if_small, empty_dataframe
from daypart.operators.ordered import with_row_number
from daypart.session import checkpoint_to_shared_dir, clone_session, new_work_dir
from daypart.sources import file_tasks
from daypart.sources.folders import FileSystem, escape_glob

_LISTING_SCHEMA = (
    "file_path string, size_bytes long, modified_at timestamp, is_folder boolean"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FETCHED_FILE_SCHEMA = StructType(
    [
        *schemas.STAGE_FILES,
        *schemas.build_schema(is_plain=BooleanType(), root=schemas.TEXT),
    ]
)

# Paths that Spark's reader neither treats as hidden nor misinterprets.
_SAFE_PATH_PATTERN = re.compile(
    r"(?!.*\._COPYING_)(?:[A-Za-z0-9][\w.=-]*+/?)+", re.ASCII
)

# Maximum number of files loaded per batch.
_FILES_PER_BATCH = 100_000

# Maximum number of files passed to Spark's reader, which collects every path and file status on the driver.
_MOST_FILES_BY_NAME = 1000

# Target average bytes read per task, and the estimated cost in bytes of opening a file.
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 32 << 10

# After this many entries, a listing task defers its unvisited directories to the next pass.
_ENTRIES_PER_TASK = 50_000

FileFilter = Callable[[DataFrame], DataFrame]


def _select_all_files(files: DataFrame) -> DataFrame:
    return files


class Stage(ABC):
    """A set of files whose paths start with ``prefix``. Files are immutable once staged."""

    prefix: str

    def under(self, prefix: str) -> Self:
        """Return a copy of the stage restricted to a longer prefix. File paths are unchanged."""
        if not prefix.startswith(self.prefix):
            raise ValueError(f"{prefix!r} is not under {self.prefix!r}")
        scoped_stage = copy.copy(self)
        scoped_stage.prefix = prefix
        return scoped_stage

    @abstractmethod
    def listing(self) -> DataFrame:
        """Recursively list every file's ``file_path``, ``size_bytes`` and ``modified_at``."""

    @abstractmethod
    def files(self, file_filter: FileFilter = _select_all_files) -> DataFrame:
        """Return ``file_path``, ``modified_at`` and ``content`` for the files selected by ``file_filter``.

        The filter may use ``file_path`` and ``modified_at``.
        """

    def batches(
        self, file_filter: FileFilter = _select_all_files
    ) -> Iterator[DataFrame]:
        """Yield the selected files in batches that can be loaded sequentially."""
        yield self.files(file_filter)

    def files_at_least(self, file_filter: FileFilter) -> DataFrame:
        """Like ``files``, but may return a superset when that is cheaper than filtering."""
        return self.files(file_filter)


class ArchivedStage(Stage):
    """A stage backed by a table with one row per file, which is far cheaper to scan than many small files.

    Set ``num_partitions`` to repartition the files when the table scan cannot be split.
    """

    def __init__(
        self, rows: DataFrame, prefix: str = "", num_partitions: int | None = None
    ):
        self._rows = rows
        self.prefix = prefix
        self._tasks = num_partitions

    def listing(self) -> DataFrame:
        size_bytes = F.octet_length("content").cast("long").alias("size_bytes")
        return self._own_rows().select("file_path", size_bytes, "modified_at")

    def files(self, file_filter: FileFilter = _select_all_files) -> DataFrame:
        files_df = self._own_rows()
        if (filtered_df := file_filter(files_df)) is not files_df:
            files_df = files_df.join(
                broadcast_if_small(filtered_df.select("file_path")),
                "file_path",
                "left_semi",
            )
        return files_df.repartition(self._tasks) if self._tasks else files_df

    def files_at_least(self, file_filter: FileFilter) -> DataFrame:
        # Skip the filter: with too many paths to broadcast, the join would shuffle file contents.
        return self.files()

    def _own_rows(self) -> DataFrame:
        return self._rows.filter(F.col("file_path").startswith(self.prefix))


class FolderStage(Stage):
    """A stage backed by a directory on a shared file system or object store, listed and read on executors.

    Small file sets use Spark's reader. For large sets, paths are not collected to the driver: rows have no ``content``
    and carry the ``root`` to stream it from instead. The same applies to large or empty files and to unsafe paths.
    """

    def __init__(self, spark: SparkSession, directory: str, prefix: str = ""):
        self.spark, self.prefix = spark, prefix
        self.root = FileSystem(spark, directory).root

    def listing(self) -> DataFrame:
        """List the directory tree in passes, each starting from the directories the previous pass left unvisited."""
        list_entries = partial(file_tasks.explore, self.root, _ENTRIES_PER_TASK)
        entry_filter = F.col("is_folder") | F.col("file_path").startswith(self.prefix)
        pending_dirs_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self.prefix.rpartition("/")[0]).alias("file_path")
        )
        listing_dfs = []
        while True:
            entries_df = checkpoint_to_shared_dir(
                pending_dirs_df.mapInArrow(list_entries, _LISTING_SCHEMA).filter(
                    entry_filter
                )
            )
            listing_dfs.append(entries_df.filter(~F.col("is_folder")).drop("is_folder"))
            pending_dirs_df = entries_df.filter("is_folder").select("file_path")
            if pending_dirs_df.isEmpty():
                return reduce(DataFrame.union, listing_dfs)
            pending_dirs_df = pending_dirs_df.repartition(
                min(
                    pending_dirs_df.count(),
                    4 * self.spark.sparkContext.defaultParallelism,
                )
            )

    def files(self, file_filter: FileFilter = _select_all_files) -> DataFrame:
        return self._fetched(self._chosen(file_filter))

    def batches(
        self, file_filter: FileFilter = _select_all_files
    ) -> Iterator[DataFrame]:
        """Yield files in batches. A backlog's listing is partitioned by batch so that each reads only its own paths."""
        filtered_df = self._chosen(file_filter)
        batch_count = math.ceil(filtered_df.count() / _FILES_PER_BATCH)
        if batch_count == 1:
            yield self._fetched(filtered_df)
        elif batch_count:
            backlog_dir = new_work_dir(self.spark, "backlog")
            batch_col = F.floor((F.col("position") - 1) / _FILES_PER_BATCH)
            numbered_df = with_row_number(filtered_df, "position")
            numbered_df.select(
                *filtered_df.columns, batch_col.alias("batch")
            ).write.parquet(backlog_dir, partitionBy="batch")
            for batch_id in range(batch_count):
                yield self._fetched(
                    self.spark.read.schema(filtered_df.schema).parquet(
                        escape_glob(f"{backlog_dir}/batch={batch_id}")
                    )
                )

    def _chosen(self, file_filter: FileFilter) -> DataFrame:
        listing_df = self.listing()
        filtered_df = file_filter(listing_df)
        return (
            listing_df
            if filtered_df is listing_df
            else checkpoint_to_shared_dir(filtered_df.select(listing_df.columns))
        )

    def _fetched(self, listing_df: DataFrame) -> DataFrame:
        file_count, cost_bytes = listing_df.agg(
            F.count("*"), F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)
        ).first()
        if file_count <= _MOST_FILES_BY_NAME:
            file_dfs = self._read_by_name(
                listing_df.select(
                    "file_path", "size_bytes", F.unix_micros("modified_at")
                ).collect()
            )
        else:
            num_partitions = max(
                self.spark.sparkContext.defaultParallelism,
                math.ceil(cost_bytes / _BYTES_PER_TASK),
            )
            file_dfs = [
                self._unopened(listing_df.repartition(min(num_partitions, file_count)))
            ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            file_dfs,
            empty_dataframe(self.spark, _FETCHED_FILE_SCHEMA),
        )

    def _read_by_name(self, files: list[Row]) -> Iterator[DataFrame]:
        native_reader_paths = defaultdict(list)
        fallback_files = []
        for path, size_bytes, mtime_micros in files:
            if (
                0 < size_bytes <= file_tasks.PIECE_BYTES
                and _SAFE_PATH_PATTERN.fullmatch(path)
            ):
                native_reader_paths[not path.endswith(".gz")].append(
                    f"{escape_glob(self.root)}/{path}"
                )
            else:
                fallback_files.append({"file_path": path, "micros": mtime_micros})
        for is_plain, paths in native_reader_paths.items():
            reader = self._reading_session.read.options(
                ignoreMissingFiles=True, recursiveFileLookup=True
            )
            yield reader.load(paths, "binaryFile", _BINARY_FILE_SCHEMA).select(
                F.substr("path", F.lit(len(self.root) + 2)).alias("file_path"),
                F.col("modificationTime").alias("modified_at"),
                "content",
                F.lit(is_plain).alias("is_plain"),
            )
        if fallback_files:
            fallback_df = self.spark.createDataFrame(
                pa.Table.from_pylist(fallback_files)
            )
            yield self._unopened(
                fallback_df.withColumn("modified_at", F.timestamp_micros("micros"))
            )

    def _unopened(self, listing_df: DataFrame) -> DataFrame:
        return listing_df.select(
            "file_path",
            "modified_at",
            F.lit(False).alias("is_plain"),
            F.lit(self.root).alias("root"),
        )

    @cached_property
    def _reading_session(self) -> SparkSession:
        """A cloned session tuned for reading small files.

        By default Spark runs one task per file to look up its size, and packs only 32 small files into a read task.
        """
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        return clone_session(
            self.spark,
            discovery_conf | {"spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES)},
        )
