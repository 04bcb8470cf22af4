"""Spark SQL access: views over tables and stages, plus the IP address and JSON functions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from daypart import schemas
from daypart.functions.ip import register_ip_functions
from daypart.functions.strict_json import register_json_functions
from daypart.plans.logs.views import create_view, logs_v2
from daypart.plans.staging.scans import scan_whole
from daypart.sources.stage import Stage


def register_sql_views(
    spark: SparkSession, sources: Mapping[str, DataFrame | Stage]
) -> None:
    """Register the SQL functions and a named view for each table or stage.

    A raw table's version 2 records are also exposed as ``<name>_typed``. A stage is read in place and has the columns
    ``file_path``, ``row_no`` and ``record``, a variant that can be queried by path, e.g. ``record:device.agent``.
    """
    register_ip_functions(spark)
    register_json_functions(spark)
    for name, source in sources.items():
        df = scan_whole(source) if isinstance(source, Stage) else source
        create_view(name, df)
        if df.columns == schemas.RAW.names:
            create_view(f"{name}_typed", logs_v2(df))
