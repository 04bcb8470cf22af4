from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daypart.operators import changes
from daypart.plans.enrichment.time_of_day import create_lookup
from daypart.schemas import TEXT, TIMESTAMP_NTZ, build_schema
from daypart.sources.table import Table
from daypart.sources.upkeep import compact
from tests.support import NO_BROADCASTS, assert_rows_equal, at, make_df, settings

SCHEMA = build_schema(name=TEXT, time=TIMESTAMP_NTZ, note=TEXT)
KEY = ["name", "time"]
MARCH = at("2024-03-10 02:30")
APRIL = at("2024-04-01 00:00")
MAY = at("2024-05-31 23:59:59.999999")
STORED_ROWS = [
    ("ada", MARCH, "old"),
    ("ada", MARCH, "old"),
    ("bo", APRIL, "old"),
    (None, APRIL, "old"),
]
STORED_ROWS += [("cy", None, "old")]


@pytest.fixture(params=[None, "month", "day"])
def table(request, spark, tmp_path):
    path = str(tmp_path / "a [table]")
    df = make_df(spark, SCHEMA, STORED_ROWS)
    return Table.create(
        spark, path, SCHEMA, df, time_column="time", grain=request.param
    )


def test_create_respects_if_exists_mode(spark, table):
    with pytest.raises(FileExistsError):
        Table.create(spark, table.path, SCHEMA)
    assert_rows_equal(
        Table.create(spark, table.path, SCHEMA, if_exists="keep").read(), STORED_ROWS
    )
    Table.create(spark, table.path, build_schema(other=TEXT), if_exists="replace")
    assert (table.read().columns, table.read().count()) == (["other"], 0)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_resolves_columns_by_position_and_does_not_deduplicate(spark, table):
    df = make_df(
        spark, "note string, moment timestamp_ntz, name string", [("di", MAY, "new")]
    )
    table.append(df)
    assert_rows_equal(table.append(df), [("di", MAY, "new")])
    assert_rows_equal(
        Table(spark, table.path).read(), STORED_ROWS + [("di", MAY, "new")] * 2
    )


def test_overwrite_can_read_target_table_and_preserves_earlier_snapshots(table):
    snapshot_df = table.read()
    table.overwrite(table.read().filter("name = 'bo'"))
    assert_rows_equal(table.read(), [("bo", APRIL, "old")])
    assert_rows_equal(snapshot_df, STORED_ROWS)


def test_truncate_preserves_schema_and_resets_metadata_and_checkpoints(table):
    table.append(table.read(), {"batch": 3})
    checkpoint = table.checkpoint_folder("job")
    table.truncate()
    assert (table.read().schema, table.read().count(), table.notes) == (SCHEMA, 0, {})
    assert table.checkpoint_folder("job") != checkpoint


def test_failed_write_leaves_table_unchanged(spark, table):
    note = F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise("new")
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(
            spark.range(8, numPartitions=8).select(F.lit("di"), F.lit(None), note),
            {"batch": 1},
        )
    assert_rows_equal(table.read(), STORED_ROWS)
    assert table.notes == {}


def test_rewrite_fails_on_concurrent_commit(spark, table):
    def delete_concurrently(df):
        changes.delete_where(Table(spark, table.path), F.col("name") == "ada")
        return df

    with pytest.raises(RuntimeError, match="meanwhile"):
        table.rewrite(lambda df: df, delete_concurrently)
    assert_rows_equal(table.read(), STORED_ROWS[2:])


def test_clone_is_independent_and_never_overwritten(table, tmp_path):
    backup = table.clone(str(tmp_path / "backup"))
    changes.update_where(table, F.lit(True), {"note": F.lit("new")})
    with pytest.raises(FileExistsError):
        table.clone(backup.path)
    assert_rows_equal(backup.read(), STORED_ROWS)


def test_delete_keeps_rows_with_null_predicate_and_rerun_is_noop(table):
    assert changes.delete_where(table, F.col("name") == "ada") == 2
    version = table.version
    assert changes.delete_where(table, F.col("name") == "ada") == 0
    assert table.version == version
    assert_rows_equal(table.read(), STORED_ROWS[2:])


def test_delete_rewrites_only_affected_files_and_retains_old_files(spark, tmp_path):
    table = Table.create(
        spark,
        str(tmp_path),
        build_schema(name=TEXT),
        spark.range(400, numPartitions=40),
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    assert changes.delete_where(table, F.col("name") == "17") == 1
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("data/write_id=2/load*/*/*.parquet")
    ] == [9]
    assert files_before < set(tmp_path.rglob("*.parquet"))
    (unused_file,) = table.unused_paths().collect()
    assert {"name": "17"} in pq.ParquetFile(
        Path(unused_file.path.removeprefix("file:"))
    ).read().to_pylist()
    assert_rows_equal(table.read(), [(str(n),) for n in range(400) if n != 17])


def test_reads_skip_superseded_files_once_they_are_the_majority(spark, tmp_path):
    table = Table.create(
        spark, str(tmp_path), build_schema(name=TEXT), spark.range(30, numPartitions=3)
    )
    for n in range(7):
        changes.delete_where(table, F.col("name") == str(n))
        assert len(table.read().inputFiles()) <= 3 * 3
    assert_rows_equal(table.read(), [(str(n),) for n in range(7, 30)])


def test_compaction_can_repartition_to_finer_grain(table):
    compact(table, "day")
    assert table.grain == "day"
    assert_rows_equal(table.read(days=["2024-03-10"]), STORED_ROWS[:2])
    assert_rows_equal(table.read(), STORED_ROWS)


def test_update_matched_updates_each_row_once_and_ignores_null_keys(spark, table):
    source_rows = [
        ("ada", MARCH),
        ("ada", MARCH),
        ("bo", MARCH),
        (None, APRIL),
        ("cy", None),
    ]
    keys_df = make_df(spark, "login string, moment timestamp_ntz", source_rows)
    assignments = {"note": F.concat("note", F.lit("!"))}
    assert (
        changes.update_matched(
            table, keys_df, {"login": "name", "moment": "time"}, assignments
        )
        == 2
    )
    assert_rows_equal(table.read(), [("ada", MARCH, "old!")] * 2 + STORED_ROWS[2:])


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"]
)
def test_merge_skips_existing_keys_but_inserts_source_duplicates_and_null_keys(
    spark, table, session_settings
):
    new_rows = [
        ("ada", APRIL, "a"),
        ("ada", APRIL, "b"),
        ("Ada", MARCH, "c"),
        ("ada", at("2001-01-01"), "d"),
    ]
    null_key_rows = [(None, APRIL, "e"), ("cy", None, "f")]
    source_df = make_df(
        spark, SCHEMA, [("ada", MARCH, "stored"), *new_rows, *null_key_rows]
    )
    with settings(spark, session_settings):
        assert [changes.insert_missing(table, source_df, KEY) for _ in range(2)] == [
            6,
            2,
        ]
    assert_rows_equal(table.read(), STORED_ROWS + new_rows + null_key_rows * 2)


def test_small_merge_into_large_table_allows_key_without_time_column(
    spark, table, monkeypatch
):
    monkeypatch.setattr(changes, "_LARGE_BYTES", 0)
    new_rows = [("di", MAY, "new"), (None, MAY, "new")]
    changes.insert_missing(
        table, make_df(spark, SCHEMA, [("ada", MAY, "stored"), *new_rows]), ["name"]
    )
    assert_rows_equal(table.read(), STORED_ROWS + new_rows)


def test_merge_populates_only_listed_columns(spark, table):
    source_df = make_df(spark, SCHEMA, [("di", MAY, "new")])
    with pytest.raises(ValueError, match="no column nte"):
        changes.insert_missing(table, source_df, KEY, ["name", "nte"])
    changes.insert_missing(table, source_df, KEY, ["time", "name"])
    assert_rows_equal(table.read(), [*STORED_ROWS, ("di", MAY, None)])


def test_merge_and_update_prune_partitions_absent_from_source(spark, tmp_path):
    df = make_df(spark, SCHEMA, STORED_ROWS)
    table = Table.create(
        spark, str(tmp_path), SCHEMA, df, time_column="time", grain="day"
    )
    (april_file,) = tmp_path.glob("data/*/*/period=2024-04-01/*.parquet")
    # Corrupt the file so the merge fails unless its partition is pruned.
    april_file.write_bytes(b"not Parquet")
    assert (
        changes.insert_missing(
            table, make_df(spark, SCHEMA, [("ada", MARCH, ""), ("di", MARCH, "")]), KEY
        )
        == 1
    )
    source_df = make_df(spark, SCHEMA, [("ada", MARCH, "")])
    assert (
        changes.update_matched(
            table, source_df, {name: name for name in KEY}, {"note": F.lit("new")}
        )
        == 2
    )


def test_compaction_preserves_rows_and_merge_still_matches_them(spark, table):
    new_rows = [("di", at(f"2024-03-{day} 12:00"), "new") for day in (10, 11, 12)]
    for row in new_rows:
        table.append(make_df(spark, SCHEMA, [row]))
    assert compact(table, table.grain and "month") == 3
    assert compact(table, table.grain and "month") == 0
    assert (
        len(
            [
                file
                for file in table.read().inputFiles()
                if f"write_id={table.version}/" in file
            ]
        )
        == 1
    )
    assert changes.insert_missing(table, make_df(spark, SCHEMA, new_rows), KEY) == 0
    assert_rows_equal(table.read(), STORED_ROWS + new_rows)


def test_lookup_rejects_labels_over_max_length(spark, tmp_path):
    lookup = create_lookup(spark, str(tmp_path), {"x" * 25: [0]})
    with pytest.raises(PySparkException, match="at most 25 characters"):
        create_lookup(spark, str(tmp_path), {"x" * 26: [0]})
    assert_rows_equal(lookup.read(), [(0, "x" * 25)])
