"""Entry points for batch loads from a stage to a table path."""

from pyspark.sql import DataFrame, SparkSession

from daypart import schemas
from daypart.plans.loading.loader import Loader, landing_columns, raw_columns
from daypart.plans.logs import views
from daypart.sources.stage import Stage
from daypart.sources.table import Table


def load_raw(
    spark: SparkSession, stage: Stage, raw_path: str, strict: bool = False
) -> Table:
    """Load new staged files into the raw table at ``raw_path``, creating the table if needed."""
    raw_table = Table.create(spark, raw_path, schemas.RAW, if_exists="keep")
    Loader(raw_table, raw_columns, strict).load(stage)
    return raw_table


def load_landing(
    spark: SparkSession, stage: Stage, landing_path: str, strict: bool = False
) -> Table:
    """Load new staged files into the landing table at ``landing_path``, creating the table if needed."""
    landing_table = Table.create(
        spark, landing_path, schemas.LANDING, time_column="load_ltz", if_exists="keep"
    )
    Loader(landing_table, landing_columns, strict).load(stage)
    return landing_table


def reload_landing(landing_table: Table, stage: Stage) -> None:
    """Truncate the landing table, which clears its load history, and reload all staged files."""
    landing_table.truncate()
    Loader(landing_table, landing_columns).load(stage)


def upgrade_feed(raw_table: Table, new_feed: Stage, view_name: str) -> DataFrame:
    """Load a version 2 feed into a raw table of version 1 records and switch its view to the version 2 schema."""
    Loader(raw_table, raw_columns).load(new_feed)
    return views.create_view(view_name, views.logs_v2(raw_table.read()))
