"""Tests that streaming jobs produce the same results regardless of arrival order, crashes and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daypart import schemas
from daypart.definitions import read_query_sql
from daypart.plans.enrichment.enricher import Enricher
from daypart.sources.inputs import InputTables
from daypart.sources.table import Table
from daypart.sources.upkeep import compact
from daypart.streaming import events, queries, summaries
from daypart.streaming.change_stream import ChangeStream
from daypart.streaming.job import create_exactly_once_job
from daypart.streaming.running_table import IncrementalSummaryTable
from tests.support import (
    NO_BROADCASTS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    landed,
    read_table,
    settings,
)


@pytest.fixture
def replay(spark, odd_dir, tmp_path):
    """Replay the landed rows in random order as three micro-batches, crashing right after the second is written."""
    rows = read_table(odd_dir, "landed_logs")
    random.Random(2).shuffle(rows)
    source_dir = tmp_path / "landed_logs.parquet"
    source_dir.mkdir()

    def run(table, write_batch):
        def write_and_crash(batch_df, commit_metadata):
            write_batch(batch_df, commit_metadata)
            raise RuntimeError("made-up crash")

        stream = InputTables(spark, str(tmp_path)).stream("landed_logs")
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(schemas.LANDING, rows[batch_id::3]),
                source_dir / f"{batch_id}.parquet",
            )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    create_exactly_once_job(
                        stream, table, "replay", write_and_crash
                    ).run_once()
            create_exactly_once_job(stream, table, "replay", write_batch).run_once()

    return run


def test_enrichment(spark, odd_dir, replay):
    inputs = InputTables(spark, odd_dir)
    output_table = inputs.new_table("output", events.ENRICHED_WITH_LINEAGE)
    replay(
        output_table,
        events.make_enrichment_writer(output_table, Enricher.from_inputs(inputs)),
    )
    assert_matches_sql(
        output_table.read(), read_query_sql(queries.stream_static_enrich), odd_dir
    )


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"]
)
def test_enrichment_as_stream_static_join(spark, odd_dir, tmp_path, session_settings):
    inputs = InputTables(spark, odd_dir)
    output_path = str(tmp_path / "output")
    with settings(spark, session_settings):
        enriched_df = Enricher.from_inputs(inputs).enrich(
            inputs.stream("landed_logs"), schemas.LINEAGE_COLUMNS
        )
        writer = enriched_df.writeStream.trigger(availableNow=True)
        writer.start(
            output_path, "parquet", checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    assert_matches_sql(
        spark.read.parquet(output_path),
        read_query_sql(queries.stream_static_enrich),
        odd_dir,
    )


def test_deduplication(spark, odd_dir, replay, tmp_path):
    path = str(tmp_path / "unique")
    unique_table = Table.create(
        spark, path, events.UNIQUE_EVENTS, time_column="datetime_iso8601", grain="month"
    )
    quarantine_table = Table.create(
        spark, str(tmp_path / "unidentified"), schemas.LANDING
    )
    replay(
        unique_table, events.make_deduplication_writer(unique_table, quarantine_table)
    )
    rows = read_table(odd_dir, "landed_logs")
    keys = [tuple(row[name] for name in schemas.EVENT_KEY) for row in rows]
    assert_rows_equal(
        unique_table.read().select(*schemas.EVENT_KEY),
        {key for key in keys if None not in key},
    )
    assert (
        unique_table.read()
        .exceptAll(
            InputTables(spark, odd_dir)["landed_logs"].select(unique_table.schema.names)
        )
        .isEmpty()
    )
    assert_rows_equal(
        quarantine_table.read(),
        [row for row, key in zip(rows, keys, strict=True) if None in key],
    )


def test_batch_retry_does_not_duplicate_quarantined_rows(spark, tmp_path):
    unique_table = Table.create(spark, str(tmp_path / "unique"), events.UNIQUE_EVENTS)
    quarantine_table = Table.create(
        spark, str(tmp_path / "unidentified"), schemas.LANDING
    )
    write_batch = events.make_deduplication_writer(unique_table, quarantine_table)
    for batch_id in (0, 0, 1):
        write_batch(
            make_df(spark, schemas.LANDING, [landed(None)]), {"batch": batch_id}
        )
    assert quarantine_table.read().count() == 2


@pytest.mark.parametrize("defers", [False, True], ids=["rewriting", "appending"])
@pytest.mark.parametrize(
    ("query", "summary_of"),
    [
        (
            queries.stream_hourly_audience,
            lambda inputs: summaries.hourly_audience(inputs["ip_locations"]),
        ),
        (
            queries.stream_activity_sessions,
            lambda inputs: summaries.build_session_summary(1800),
        ),
        (queries.stream_gamer_last_seen, lambda inputs: summaries.last_seen()),
    ],
    ids=["hourly", "sessions", "last_seen"],
)
def test_incremental_summary_matches_reference_sql(
    spark, odd_dir, replay, query, summary_of, defers
):
    inputs = InputTables(spark, odd_dir)
    summary = summary_of(inputs)
    summary_table = IncrementalSummaryTable(
        inputs.new_table("summary", summary.schema), summary, 0 if defers else 1 << 30
    )
    replay(summary_table.table, summary_table.upsert)
    assert_matches_sql(
        summary_table.read().drop("load_ltz", *schemas.LINEAGE_COLUMNS),
        read_query_sql(query),
        odd_dir,
    )


def test_late_event_merges_two_sessions_before_table_is_rewritten(spark, tmp_path):
    landing_table = Table.create(spark, str(tmp_path / "landing"), schemas.LANDING)
    summary = summaries.build_session_summary(1800)
    summary_table = IncrementalSummaryTable(
        Table.create(spark, str(tmp_path / "sessions"), summary.schema), summary, 0
    )
    job = ChangeStream.create(landing_table, "sessions").consumer(
        summary_table.table, summary_table.upsert
    )
    for times in (["10:00", "11:00", "11:30:00.000001"], ["10:30"]):
        landing_table.append(
            make_df(
                spark,
                schemas.LANDING,
                [landed("ada", f"2024-12-01 {time}") for time in times],
            )
        )
        job.run_once()
    isolated_event_time = at("2024-12-01 11:30:00.000001")
    expected_sessions = [
        ("ada", at("2024-12-01 10:00"), at("2024-12-01 11:00"), 3),
        ("ada", isolated_event_time, isolated_event_time, 1),
    ]
    assert summary_table.table.read().count() == 4
    assert_rows_equal(summary_table.read(), expected_sessions)
    compact(summary_table.table)
    assert_rows_equal(summary_table.read(), expected_sessions)
