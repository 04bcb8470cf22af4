"""Access to a directory of input tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daypart import schemas
from daypart.session import new_work_dir
from daypart.sources.folders import (
    UNLIMITED_FILE_AGE,
    FileSystem,
    escape_glob,
    to_stream_glob,
)
from daypart.sources.stage import ArchivedStage
from daypart.sources.table import Grain, Table

SCHEMAS = {
    "stage_files": schemas.STAGE_FILES,
    "game_logs": schemas.RAW_TEXT,
    "landed_logs": schemas.LANDING,
    "file_loads": schemas.FILE_LOADS,
    "ip_locations": schemas.IP_LOCATIONS,
    "time_of_day_lu": schemas.TIME_OF_DAY,
    "logs_enhanced": schemas.ENRICHED,
}

# Spark's default minimum split size, and the minimum amount of Parquet data that justifies a task.
_SMALLEST_SPLIT_BYTES = 4 << 20
_SMALLEST_TASK_BYTES = 192 << 10

_BATCH_BYTES_PER_CORE = 1 << 30

# Partition grain (``day`` or ``month``) for tables that queries write. Unset by default, as they modify full histories.
GRAIN_SETTING = "spark.daypart.grain"

_TIME_COLUMNS = {"landed_logs": "load_ltz", "logs_enhanced": "game_event_utc"}


class InputTables:
    """Reads input tables with their declared schemas, if any. Inputs are read-only: jobs work on copies."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._files = FileSystem(spark, str(data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(escape_glob(self._path(name)))

    def spread(self, name: str) -> DataFrame:
        """Read a table for processing that costs far more per row than the scan does.

        The table is repartitioned only if its scan has too few splits to keep the cores busy.
        """
        num_partitions = self._tasks_beyond_scan(name)
        return self[name].repartition(num_partitions) if num_partitions else self[name]

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing and newly added files. A backlog is split into micro-batches."""
        batch_bytes = self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
        )
        return reader.schema(SCHEMAS[name]).parquet(to_stream_glob(self._path(name)))

    def stage(self, prefix: str = "") -> ArchivedStage:
        """Return a stage of the files in ``stage_files`` whose paths start with ``prefix``."""
        return ArchivedStage(
            self["stage_files"], prefix, self._tasks_beyond_scan("stage_files")
        )

    def working_copy(self, name: str) -> Table:
        """Create a writable copy of an input table in the shared directory."""
        df = self.spread(name)
        return self.new_table(name, SCHEMAS[name], df, _TIME_COLUMNS.get(name))

    def new_table(
        self,
        label: str,
        schema: StructType,
        df: DataFrame | None = None,
        time_column: str | None = None,
    ) -> Table:
        """Create a table in the shared directory."""
        path = new_work_dir(self.spark, label)
        return Table.create(
            self.spark, path, schema, df, time_column=time_column, grain=self.grain
        )

    @property
    def grain(self) -> Grain | None:
        return self.spark.conf.get(GRAIN_SETTING, None)

    def size_bytes(self, name: str) -> int:
        return self._files.size(f"{name}.parquet")

    def _tasks_beyond_scan(self, name: str) -> int | None:
        """Return the target partition count if it is at least twice the estimated scan splits, otherwise None."""
        size_bytes = self.size_bytes(name)
        num_splits = max(1, size_bytes // _SMALLEST_SPLIT_BYTES)
        num_splits = min(
            num_splits, self._files.row_groups(f"{name}.parquet") or num_splits
        )
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _SMALLEST_TASK_BYTES,
        )
        return num_partitions if num_partitions >= 2 * num_splits else None

    def _path(self, name: str) -> str:
        return f"{self._files.root}/{name}.parquet"
