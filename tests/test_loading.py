"""Tests for batch and streaming (`Pipe`) loads. All malformed files are synthetic."""

import gzip
import json
import time
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from daypart import schemas
from daypart.plans.loading import queries, repair
from daypart.plans.loading.jobs import load_landing, load_raw, reload_landing
from daypart.plans.loading.loader import (
    Loader,
    LoadReport,
    MalformedFilesError,
    landing_columns,
)
from daypart.sources.inputs import InputTables
from daypart.sources.stage import FolderStage
from daypart.sources.table import Table
from daypart.sources.upkeep import compact
from daypart.streaming.pipe import Pipe
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    to_multiset,
    collect_dicts,
    get_executed_plan,
    make_df,
    instant,
    write_staged_file,
    read_table,
    record,
    measure_result_bytes,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the [stage]"


@pytest.fixture
def stage(spark, folder):
    return FolderStage(spark, str(folder), "live/")


@pytest.fixture
def loader(spark, tmp_path):
    return Loader(
        Table.create(spark, str(tmp_path / "landing"), schemas.LANDING), landing_columns
    )


def logins(table):
    return sorted(row["user_login"] for row in collect_dicts(table.read()))


@pytest.mark.parametrize(
    "load",
    [
        lambda stage, loader: loader.load(stage),
        lambda stage, loader: Pipe(stage, loader).run_once(),
    ],
    ids=["batch", "pipe"],
)
def test_each_file_is_loaded_or_rejected_exactly_once(
    odd_dir, folder, stage, loader, load
):
    load(stage, loader)
    files = read_table(odd_dir, "stage_files")
    for file in files:
        write_staged_file(
            folder, file["file_path"], file["content"], file["modified_at"]
        )
    for _ in range(2):
        load(stage, loader)
    assert_rows_equal(
        loader.table.read().drop("load_ltz"),
        brute_force.parse_typed_records(files, "live/"),
    )
    live_files = [
        (file["file_path"], file["content"])
        for file in files
        if file["file_path"].startswith("live/")
    ]
    verdicts = [
        (path, brute_force.parse_file(path, content)[0]) for path, content in live_files
    ]
    assert_rows_equal(
        loader.history.entries().select("log_file_name", "verdict"), verdicts
    )


def test_rows_and_history_share_load_timestamp_truncated_to_seconds(
    folder, stage, loader
):
    write_staged_file(folder, "live/a.json", [record("ada"), record("bo")])
    write_staged_file(folder, "live/deep/b.json.gz", gzip.compress(b"[]"))
    write_staged_file(folder, "live/c.json", b"[{")
    started_at = datetime.now(UTC).replace(microsecond=0)
    assert loader.load(stage) == LoadReport(
        files_loaded=2, files_rejected=1, rows_loaded=2
    )
    assert loader.load(stage) == LoadReport()
    (loaded_at,) = {row["load_ltz"] for row in collect_dicts(loader.table.read())}
    assert loaded_at.microsecond == 0 and started_at <= loaded_at <= datetime.now(UTC)
    assert_rows_equal(
        loader.history.loaded(),
        [("live/a.json", loaded_at, 2), ("live/deep/b.json.gz", loaded_at, 0)],
    )
    assert_rows_equal(
        loader.history.rejected(), [("live/c.json", loaded_at, "bad_json")]
    )


def test_strict_load_writes_nothing_until_all_files_are_valid(
    spark, folder, stage, tmp_path
):
    write_staged_file(folder, "live/a.json", [record("ada")])
    write_staged_file(folder, "live/b.json", b"")
    path = str(tmp_path / "raw")
    with pytest.raises(MalformedFilesError, match="live/b.json: bad_json"):
        load_raw(spark, stage, path, strict=True)
    assert Table(spark, path).read().count() == 0
    write_staged_file(folder, "live/b.json", record("bo"))
    raw_table = load_raw(spark, stage, path, strict=True)
    assert (raw_table.read().dtypes, raw_table.read().count()) == (
        [("raw_log", "variant")],
        2,
    )


def test_modified_file_is_retried_only_if_previously_rejected(folder, stage, loader):
    write_staged_file(folder, "live/a.json", [record("ada")], instant("2024-12-01"))
    write_staged_file(folder, "live/b.json", b"[{", instant("2024-12-01"))
    loader.load(stage)
    write_staged_file(folder, "live/a.json", [record("changed")])
    write_staged_file(folder, "live/b.json", [record("bo")])
    loader.load(stage)
    assert logins(loader.table) == ["ada", "bo"]


def test_truncating_table_allows_files_to_be_reloaded(spark, folder, stage, tmp_path):
    write_staged_file(folder, "live/a.json", [record("ada")])
    landing_table = load_landing(spark, stage, str(tmp_path / "landing"))
    reload_landing(landing_table, stage)
    assert logins(landing_table) == ["ada"]


def test_reload_driver_result_size_does_not_grow_with_file_count(
    spark, folder, stage, loader
):
    result_bytes = []
    for num_files in (1500, 4500):
        for n in range(num_files):
            write_staged_file(folder, f"live/{n}.json", [record(str(n))])
        result_bytes.append(
            measure_result_bytes(spark, lambda: reload_landing(loader.table, stage))
        )
        assert logins(loader.table) == sorted(map(str, range(num_files)))
    assert result_bytes[1] - result_bytes[0] < 30_000


def test_backlog_read_on_executors_loads_each_file_once_in_full_batches(
    odd_dir, folder, stage, loader, monkeypatch
):
    files = [
        file
        for file in read_table(odd_dir, "stage_files")
        if file["file_path"].startswith("live/")
    ]
    for file in files:
        write_staged_file(
            folder, file["file_path"], file["content"], file["modified_at"]
        )
    batch_size = len(files) // 3 + 1
    monkeypatch.setattr("daypart.sources.stage._MOST_FILES_BY_NAME", 0)
    monkeypatch.setattr("daypart.sources.stage._FILES_PER_BATCH", batch_size)
    assert [batch.count() for batch in stage.batches()] == [
        batch_size,
        batch_size,
        len(files) - 2 * batch_size,
    ]
    loader.load(stage)
    assert loader.load(stage) == LoadReport()
    assert_rows_equal(
        loader.table.read().drop("load_ltz"),
        brute_force.parse_typed_records(files, "live/"),
    )
    verdicts = [
        (
            file["file_path"],
            brute_force.parse_file(file["file_path"], file["content"])[0],
        )
        for file in files
    ]
    assert_rows_equal(
        loader.history.entries().select("log_file_name", "verdict"), verdicts
    )


def test_interrupted_backlog_resumes_after_last_committed_batch_without_caching(
    spark, folder, stage, loader, monkeypatch
):
    monkeypatch.setattr("daypart.sources.stage._FILES_PER_BATCH", 2)
    original_check = loader._check

    def fail_on_second_batch(entries):
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
        if logins(loader.table):
            raise RuntimeError("made-up failure")
        return original_check(entries)

    for name in "abcde":
        write_staged_file(folder, f"live/{name}.json", [record(name)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(loader, "_check", fail_on_second_batch)
        loader.load(stage)
    assert len(logins(loader.table)) == loader.history.loaded().count() == 2
    assert loader.load(stage) == LoadReport(files_loaded=3, rows_loaded=3)
    assert logins(loader.table) == list("abcde")


def test_archive_load_is_idempotent(spark, odd_dir, loader):
    archive = InputTables(spark, odd_dir).stage("live/")
    for source in (archive.under("live/2024/"), archive, archive):
        report = loader.load(source)
    assert report == LoadReport()
    expected = brute_force.parse_typed_records(
        read_table(odd_dir, "stage_files"), "live/"
    )
    assert_rows_equal(loader.table.read().drop("load_ltz"), expected)


def test_files_in_imported_history_are_skipped(spark, folder, stage, loader):
    loader.history.adopt(
        make_df(
            spark, schemas.FILE_LOADS, [(1, "live/a.json", instant("2024-12-01"), 0)]
        )
    )
    write_staged_file(folder, "live/a.json", [record("ada")])
    write_staged_file(folder, "live/A.json", [record("bo")])
    Pipe(stage, loader).run_once()
    assert logins(loader.table) == ["bo"]


def test_compaction_preserves_load_history(folder, stage, loader):
    for name in "abc":
        write_staged_file(folder, f"live/{name}.json", [record(name)])
        loader.load(stage)
    assert compact(loader.table) == 3
    assert loader.load(stage) == LoadReport()
    assert (logins(loader.table), loader.history.loaded().count()) == (list("abc"), 3)
    assert loader.table.unused_paths().count() == 4


def test_running_pipe_loads_repaired_file_and_single_hidden_file(
    folder, stage, loader, tmp_path
):
    def upload_and_wait(name, login):
        write_staged_file(tmp_path, "upload", [record(login)])
        (tmp_path / "upload").rename(folder / name)
        runs_before = len(reports)
        deadline = time.monotonic() + 120
        while len(reports) < runs_before + 2 and time.monotonic() < deadline:
            assert not pipe.wait(0.1)

    write_staged_file(folder, "live/a.json", b"[{", instant("2024-12-01"))
    reports = []
    pipe = Pipe(stage, loader, reports.append)
    pipe.resume(every_seconds=1)
    try:
        while not reports:
            assert not pipe.wait(0.1)
        upload_and_wait("live/a.json", "ada")
        assert logins(loader.table) == ["ada"]
        upload_and_wait("live/_x.json", "bo")
    finally:
        pipe.pause()
    assert logins(loader.table) == ["ada", "bo"]
    assert [report.files_rejected for report in reports if report != LoadReport()] == [
        1,
        0,
        0,
    ]


def test_files_added_while_paused_load_once_regardless_of_modification_time(
    folder, stage, loader
):
    write_staged_file(folder, "live/a.json", [record("ada")])
    pipe = Pipe(stage, loader)
    pipe.resume()
    try:
        pipe.wait_for_first_run()
        assert pipe.state == "running"
        assert (
            pipe.next_run.timestamp() % 300 == 0
            and 0 < pipe.next_run.timestamp() - time.time() <= 300
        )
    finally:
        pipe.pause()
    write_staged_file(folder, "live/b.json", [record("bo")], instant("2001-01-01"))
    assert (pipe.state, pipe.next_run, pipe.queued_files().count()) == (
        "paused",
        None,
        1,
    )
    assert logins(loader.table) == ["ada"]
    Pipe(stage, loader).run_once()
    assert logins(loader.table) == ["ada", "bo"]


def test_resumed_pipe_driver_result_size_does_not_grow_with_file_count(
    folder, stage, loader, monkeypatch
):
    monkeypatch.setattr("daypart.plans.loading.history._LARGE_BYTES", 0)
    result_bytes = []
    for new_file_ids in (range(1), range(1, 1500), range(1500, 9000)):
        for n in new_file_ids:
            write_staged_file(folder, f"live/{n}.json", [record(str(n))])
        result_bytes.append(
            measure_result_bytes(stage.spark, Pipe(stage, loader).run_once)
        )
    assert logins(loader.table) == sorted(map(str, range(9000)))
    assert result_bytes[2] - result_bytes[1] < 75_000


@pytest.mark.parametrize(("old_files", "is_thinned"), [(2, False), (50, True)])
def test_history_is_prefiltered_only_when_much_larger_than_listing(
    spark, loader, monkeypatch, old_files, is_thinned
):
    monkeypatch.setattr("daypart.plans.loading.history._LARGE_BYTES", -1)
    timestamp = instant("2024-12-01")
    loader.history.adopt(
        make_df(
            spark,
            schemas.FILE_LOADS,
            [(n, f"{n}.json", timestamp, 0) for n in range(old_files)],
        )
    )
    listing_df = make_df(
        spark,
        "file_path string, modified_at timestamp",
        [("1.json", timestamp), ("new.json", timestamp)],
    )
    unseen_df = loader.history.unseen(listing_df)
    assert_rows_equal(unseen_df, [("new.json", timestamp)])
    assert ("BroadcastExchange" in get_executed_plan(unseen_df)) == is_thinned


def test_run_once_discovers_hidden_and_empty_files(folder, stage, loader):
    write_staged_file(folder, "live/_a.json", [record("ada")])
    write_staged_file(folder, "live/empty.json", b"")
    Pipe(stage, loader).run_once()
    assert (logins(loader.table), loader.history.rejected().count()) == (["ada"], 1)


def test_batch_retry_after_failure_is_idempotent(folder, stage, loader):
    def fail_after_load(report):
        raise RuntimeError("made-up failure")

    write_staged_file(folder, "live/a.json", [record("ada")])
    failing_pipe = Pipe(stage, loader, after_load=fail_after_load)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        failing_pipe.run_once()
    assert failing_pipe.state == "failed"
    Pipe(stage, loader).run_once()
    assert logins(loader.table) == ["ada"]


@pytest.mark.parametrize(
    ("query", "prefixes", "view_name"),
    [
        (queries.feed_upgrade_load, ("launch/", "revised/"), "logs"),
        (queries.live_logs_view, "live/", "live_logs"),
    ],
)
def test_loaded_feed_is_registered_as_view(spark, data_dir, query, prefixes, view_name):
    def normalize_raw_log(row, value):
        return row | {"raw_log": json.dumps(value, sort_keys=True)}

    records = brute_force.parse_typed_records(
        read_table(data_dir, "stage_files"), prefixes
    )
    expected = [
        normalize_raw_log(row, row["record"])
        for row in brute_force.filter_v2_records(records)
    ]
    view_df = query(spark, data_dir)
    assert to_multiset(
        normalize_raw_log(row, json.loads(row["raw_log"]))
        for row in collect_dicts(view_df)
    ) == to_multiset(expected, view_df.columns)
    assert spark.table(view_name).columns == view_df.columns


def test_landing_repair(spark, data_dir):
    def get_record_key(row):
        return row["log_file_name"], row["log_file_row_id"]

    landed_rows = sorted(
        read_table(data_dir, "landed_logs"),
        key=lambda row: row["load_ltz"],
        reverse=True,
    )
    loaded_paths = {
        row["log_file_name"] for row in landed_rows + read_table(data_dir, "file_loads")
    }
    staged_rows = brute_force.parse_typed_records(
        [
            f
            for f in read_table(data_dir, "stage_files")
            if f["file_path"] in loaded_paths
        ]
    )
    counts_by_key = Counter(map(get_record_key, landed_rows))
    expected = {
        get_record_key(row): row | {"copies": counts_by_key[get_record_key(row)]}
        for row in staged_rows + landed_rows
    }
    assert_rows_equal(queries.landing_repair(spark, data_dir), expected.values())


def test_landing_repair_is_idempotent(spark, odd_dir):
    inputs = InputTables(spark, odd_dir)
    landing_table = inputs.working_copy("landed_logs")
    for is_first_run in (True, False):
        assert bool(repair.deduplicate_landing(landing_table)) == is_first_run
        assert (
            bool(
                repair.backfill_missing_records(
                    landing_table, inputs.stage(), inputs["file_loads"]
                )
            )
            == is_first_run
        )
        assert landing_table.version == 3
