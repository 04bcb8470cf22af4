"""Helpers for building inputs and comparing results."""

import json
import os
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daypart import schemas
from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.enrichment.time_of_day import build_lookup_df
from daypart.sources.inputs import SCHEMAS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

Exchange = namedtuple("Exchange", "columns rows raw_bytes")


def at(text):
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def instant(text):
    return at(text).replace(tzinfo=UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(rows, columns=None):
    """Convert a DataFrame, an Arrow table, dicts or tuples to a multiset of row tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    values = (
        [row[name] for name in columns or row] if isinstance(row, dict) else row
        for row in rows
    )
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    )


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, counting duplicates. Expected dicts are compared on the result's columns."""
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected, result.columns)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over a ``value`` column and return the results in input order."""
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return df.orderBy("n").select(expression).toArrow().column(0).to_pylist()


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_exchange_metrics(df, kind="Exchange"):
    """Execute the DataFrame and return metrics for each shuffle, or each ``BroadcastExchange``, in its final plan."""
    df.collect()
    exchanges = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == kind:
            metrics = (
                "shuffleRecordsWritten" if kind == "Exchange" else "numOutputRows",
                "dataSize",
            )
            exchanges.append(
                Exchange(
                    list(node.schema().names()),
                    *(node.longMetric(name).value() for name in metrics),
                )
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return exchanges


def measure_result_bytes(spark, action):
    """Run ``action`` and return the total size in bytes of the task results sent to the driver."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    # Long-running sessions evict skipped stages from the status store. They ran no tasks, so can be ignored.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).resultSize()
        for stage_id in stage_ids
    )


def write_staged_file(stage, name, content, modified_at=None):
    """Write a staged file. Content other than bytes is serialized as JSON."""
    path = Path(stage) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else json.dumps(content).encode()
    )
    if modified_at:
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


def record(login, time="2024-12-01T10:00:00Z", event="login", address="10.0.0.1"):
    """Build a log record with the version 2 schema."""
    return {
        "datetime_iso8601": time,
        "user_event": event,
        "user_login": login,
        "ip_address": address,
    }


def landed(
    login,
    time="2024-12-01 10:00",
    event="login",
    address="10.0.0.1",
    loaded="2024-12-01 12:00",
):
    """Build a landing table row."""
    return ("live/a.json", 1, instant(loaded), time and at(time), event, login, address)


def make_simple_enricher(spark):
    """Build an enricher that geolocates all of 10.0.0.0/8 to Nairobi."""
    location = {"city": "Nairobi", "country": "KE", "timezone": "Africa/Nairobi"}
    ranges = [{"start_ip_int": 10 << 24, "end_ip_int": (11 << 24) - 1, **location}]
    return Enricher(
        make_df(spark, schemas.IP_LOCATIONS, ranges), build_lookup_df(spark)
    )
