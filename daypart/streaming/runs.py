"""Persisted run history of a long-running job, so any process can check its status and past activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.plans.loading.history import LoadHistory
from daypart.plans.loading.loader import LoadReport
from daypart.schemas import TIMESTAMP_LTZ, NUMBER, TEXT, build_schema
from daypart.sources.stage import Stage
from daypart.sources.table import Table

_COUNT_COLUMNS = (
    "files_loaded",
    "files_rejected",
    "files_queued",
    "rows_landed",
    "rows_inserted",
)
RUNS = build_schema(
    entry_no=NUMBER,
    recorded_ltz=TIMESTAMP_LTZ,
    action=TEXT,
    state=TEXT,
    **dict.fromkeys(_COUNT_COLUMNS, NUMBER),
)


class RunHistory:
    """Log of every run, pause and resume of the job that loads ``target_table``, stored under that table's path."""

    def __init__(self, target_table: Table):
        self._loaded = target_table
        self.table = Table(target_table.spark, f"{target_table.path}/runs")

    def record(
        self,
        action: str,
        state: str,
        load_report: LoadReport = LoadReport(),
        files_queued: int = 0,
        rows_inserted: int = 0,
    ) -> None:
        spark = self.table.spark
        entry_no = (
            Table.create(spark, self.table.path, RUNS, if_exists="keep").notes.get(
                "entries", 0
            )
            + 1
        )
        counts = (
            load_report.files_loaded,
            load_report.files_rejected,
            files_queued,
            load_report.rows_loaded,
            rows_inserted,
        )
        values = map(F.lit, (entry_no, F.current_timestamp(), action, state, *counts))
        self.table.append(
            spark.range(1, numPartitions=1).select(*values), {"entries": entry_no}
        )

    def entries(self) -> DataFrame:
        return self.table.read()

    def status(self, stage: Stage) -> DataFrame:
        """Return one row with the last recorded ``state``, the current ``files_queued`` and ``last_run_ltz``.

        A killed job writes no further entries, so it still shows as running while ``last_run_ltz`` goes stale.
        """
        queued_files = LoadHistory(self._loaded).unseen(stage.listing(), stage.prefix)
        return self.entries().agg(
            F.max_by("state", "entry_no").alias("state"),
            F.lit(queued_files.count()).cast("long").alias("files_queued"),
            F.max(F.when(F.col("action") == "run", F.col("recorded_ltz"))).alias(
                "last_run_ltz"
            ),
        )
