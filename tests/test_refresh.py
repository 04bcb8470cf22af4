"""Tests for the jobs that load staged files into the enriched table."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from daypart import schemas
from daypart.plans.logs.views import logs_v2
from daypart.plans.refresh import jobs, repairs, trials
from daypart.sources.inputs import InputTables
from daypart.sources.stage import FolderStage
from daypart.sources.table import Table
from daypart.streaming import refresh
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    make_df,
    landed,
    write_staged_file,
    record,
    make_simple_enricher,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "stage").mkdir()
    return tmp_path / "stage"


@pytest.fixture
def stage(spark, folder):
    return FolderStage(spark, str(folder))


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name, schema: Table.create(spark, str(tmp_path / name), schema)


@pytest.fixture
def enriched(new_table):
    return new_table("enriched", schemas.ENRICHED)


def assert_gamers(table, *expected_names):
    assert_rows_equal(
        table.read().select("gamer_name"), [(name,) for name in expected_names]
    )


def test_batch_job_is_idempotent(spark, folder, stage, tmp_path):
    write_staged_file(folder, "launch/a.json", [record("old") | {"agent": "headset"}])
    write_staged_file(
        folder,
        "revised/a.json",
        [record("ada", "2024-12-01T22:00:00Z"), record("lost", address="::1")],
    )
    write_staged_file(folder, "live/a.json", [record("not asked for")])
    feeds = [stage.under("launch/"), stage.under("revised/")]
    local_time_fields = (
        "Africa/Nairobi",
        at("2024-12-02 01:00"),
        "Mon",
        "Late at night",
    )
    for _ in range(2):
        table = jobs.build_from_files(
            spark, feeds, make_simple_enricher(spark), str(tmp_path / "out")
        )
        expected = (
            "10.0.0.1",
            "ada",
            "login",
            at("2024-12-01 22:00"),
            "Nairobi",
            None,
            "KE",
            *local_time_fields,
        )
        assert_rows_equal(table.read(), [expected])


def test_append_all_returns_before_and_after_row_counts(spark, enriched):
    enriched_df = make_simple_enricher(spark).enrich(
        make_df(spark, schemas.LANDING, [landed("ada"), landed("bo")])
    )
    assert [jobs.append_all(enriched, enriched_df) for _ in range(2)] == [
        (0, 2),
        (2, 4),
    ]


def test_scheduled_job_merges_full_history_on_every_run(
    spark, folder, stage, new_table, enriched
):
    job = refresh.ScheduledRefresh(
        stage, new_table("raw", schemas.RAW), enriched, make_simple_enricher(spark)
    )
    write_staged_file(folder, "1.json", [record("ada"), record("ada"), record(None)])
    job.run_once()
    write_staged_file(folder, "2.json", [record("ada"), record("bo")])
    job.run_once()
    assert_gamers(enriched, "ada", "ada", "bo", None, None)
    job.run_once()
    assert_gamers(enriched, "ada", "ada", "bo", None, None, None)


def test_scheduled_job_does_not_repeat_merge_after_crash(
    spark, folder, stage, new_table, enriched
):
    def merge_and_crash(*args):
        jobs.merge_raw(*args)
        raise RuntimeError("made-up crash")

    job = refresh.ScheduledRefresh(
        stage, new_table("raw", schemas.RAW), enriched, make_simple_enricher(spark)
    )
    write_staged_file(folder, "1.json", [record(None)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(refresh, "merge_raw", merge_and_crash)
        job.run_once()
    job.resume()
    try:
        job.pipe.wait_for_first_run()
    finally:
        job.pause()
    assert_gamers(enriched, None)


def test_event_driven_job_merges_each_new_row_once(
    spark, folder, stage, new_table, enriched
):
    landing_table = new_table("landing", schemas.LANDING)
    landing_table.append(make_df(spark, schemas.LANDING, [landed("landed earlier")]))
    for name, records in {
        "1.json": [record("ada"), record(None)],
        "2.json": [record("ada"), record("bo")],
    }.items():
        write_staged_file(folder, name, records)
        refresh.EventDrivenRefresh(
            stage, landing_table, enriched, make_simple_enricher(spark)
        ).run_once()
    assert_gamers(enriched, "ada", None, "bo")


def test_long_running_job_processes_new_files_and_reports_status(
    spark, folder, stage, new_table, enriched, tmp_path
):
    landing_table = new_table("landing", schemas.LANDING)
    job = refresh.EventDrivenRefresh(
        stage, landing_table, enriched, make_simple_enricher(spark)
    )

    def get_status():
        columns = (
            "state",
            "files_queued",
            "rows_queued",
            "last_load_ltz IS NULL",
            "next_run_ltz IS NULL",
        )
        return [
            tuple(row.values())
            for row in collect_dicts(job.status().orderBy("job").selectExpr(*columns))
        ]

    write_staged_file(folder, "1.json", [record("ada"), record("bo")])
    assert get_status() == [
        ("paused", 1, None, True, True),
        ("paused", 0, 0, True, True),
    ]
    job.pipe.loader.load(stage)
    assert get_status() == [
        ("paused", 0, None, False, True),
        ("paused", 1, 2, True, True),
    ]
    job.resume(every_seconds=1)
    try:
        write_staged_file(tmp_path, "upload.json", [record("cy")])
        (folder / "2.json").hardlink_to(tmp_path / "upload.json")
        deadline = time.monotonic() + 120
        while (
            enriched.read().count() < 3 or job.changes.has_data()
        ) and time.monotonic() < deadline:
            assert not job.wait(0.5)
        assert get_status() == [
            ("running", 0, None, False, False),
            ("running", 0, 0, False, False),
        ]
    finally:
        job.pause()
    assert_gamers(enriched, "ada", "bo", "cy")


@pytest.mark.parametrize(
    "schema", [schemas.RAW, schemas.RAW_TEXT], ids=["variant", "text"]
)
def test_traced_record_is_processed_and_cleaned_up(spark, new_table, enriched, schema):
    raw_table = new_table("raw", schema)
    trials.insert_json_record(raw_table, json.dumps(record("ada")))
    steps = trials.trace_record(
        raw_table,
        enriched,
        make_simple_enricher(spark),
        json.dumps(record("probe")),
        "probe",
    )
    assert_rows_equal(
        steps, [(1, 1, 0, 1, 0), (2, 2, 1, 1, 0), (3, 2, 1, 2, 1), (4, 1, 0, 1, 0)]
    )
    assert_rows_equal(logs_v2(raw_table.read()).select("user_login"), [("ada",)])


@pytest.mark.parametrize("text", ["", "{", "{} {}", "{}]", '{"a": 1, "a": 2}'])
def test_malformed_json_is_not_inserted(new_table, text):
    raw_table = new_table("raw", schemas.RAW)
    with pytest.raises(ValueError, match="Not well-formed"):
        trials.insert_json_record(raw_table, text)
    assert raw_table.read().count() == 0


def test_backfill_and_deduplication_are_persisted_and_idempotent(spark, odd_dir):
    table = InputTables(spark, odd_dir).working_copy("logs_enhanced")
    assert repairs.backfill_local_time(table) > 0
    assert repairs.backfill_local_time(table) == 0
    deduplicated_rows = collect_dicts(repairs.deduplicate(table))
    assert_rows_equal(table.read(), deduplicated_rows)
    assert_rows_equal(
        repairs.deduplicate(table), [row | {"copies": 1} for row in deduplicated_rows]
    )
