import gzip
import json

import pyarrow as pa
import pytest

from daypart.plans.staging import scans
from daypart.sources import file_tasks
from daypart.sources.inputs import InputTables
from daypart.sources.stage import FolderStage
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    get_executed_plan,
    write_staged_file,
    read_table,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, odd_dir):
    root = tmp_path_factory.mktemp("stage") / "odd [name]"
    for file in read_table(odd_dir, "stage_files"):
        write_staged_file(root, file["file_path"], file["content"], file["modified_at"])
    return str(root)


@pytest.mark.parametrize("prefix", ["", "live/", "live", "live/2024/1", "nowhere/"])
def test_folder_stage_matches_archive_stage(spark, folder, odd_dir, prefix):
    stage = FolderStage(spark, folder).under(prefix)
    archive = InputTables(spark, odd_dir).stage(prefix)
    assert_rows_equal(stage.listing(), collect_dicts(archive.listing()))
    assert_rows_equal(scans.validate(stage), collect_dicts(scans.validate(archive)))


def test_directory_tree_over_task_limit_is_listed_incrementally(
    spark, folder, odd_dir, monkeypatch
):
    monkeypatch.setattr("daypart.sources.stage._ENTRIES_PER_TASK", 1)
    assert_rows_equal(
        FolderStage(spark, folder).listing(),
        collect_dicts(InputTables(spark, odd_dir).stage().listing()),
    )


@pytest.mark.parametrize(
    "piece_bytes", [1, 100, 1 << 20], ids=["all long", "some long", "none long"]
)
@pytest.mark.parametrize("report", [scans.validate, scans.scan_json, scans.scan_text])
def test_chunking_large_files_does_not_change_results(
    spark, folder, odd_dir, monkeypatch, piece_bytes, report
):
    expected = collect_dicts(report(InputTables(spark, odd_dir).stage("live/")))
    monkeypatch.setattr("daypart.sources.file_tasks.PIECE_BYTES", piece_bytes)
    assert_rows_equal(report(FolderStage(spark, folder, "live/")), expected)


def test_prefix_outside_stage_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="not under"):
        FolderStage(spark, folder, "live/").under("launch/")


def test_regular_files_use_native_binary_file_scan(spark, tmp_path):
    write_staged_file(tmp_path, "live/day=1/a.json", [1, 2])
    plan = get_executed_plan(scans.scan_json(FolderStage(spark, str(tmp_path))))
    assert plan.count("FileScan binaryFile") == 1
    assert "LocalTableScan <empty>" in plan.partition("MapInArrow")[2].splitlines()[1]


def test_flat_directory_is_listed_in_bounded_batches(tmp_path):
    for n in range(35):
        write_staged_file(tmp_path, f"{n}.json", [])
    batches = file_tasks.explore(
        f"file:{tmp_path}", 10, [pa.record_batch({"file_path": [""]})]
    )
    assert [len(batch) for batch in batches] == [10, 10, 10, 5]


@pytest.mark.parametrize("cut", [file_tasks.json_pieces, file_tasks.line_pieces])
def test_highly_compressed_file_is_split_into_bounded_chunks(cut):
    content = gzip.compress(json.dumps([{"a": 1}] * 20_000, indent=0).encode())
    assert len(content) < 1000
    file_batch = pa.record_batch(
        {"file_path": ["a.gz"], "modified_at": [None], "content": [content]}
    )
    chunks = pa.Table.from_batches(file_tasks.open_files(cut, 1000, [file_batch]))[
        "content"
    ].to_pylist()
    assert len(chunks) > 200 and max(map(len, chunks)) < 2100
