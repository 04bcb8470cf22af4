import pytest
from pyspark.sql import functions as F

from daypart import schemas
from daypart.operators.changes import delete_where
from daypart.plans.refresh.jobs import COLUMNS_WITHOUT_LOCAL_TIME
from daypart.sources.table import Table
from daypart.sources.upkeep import compact
from daypart.streaming.change_stream import ChangeStream
from daypart.streaming.refresh import ChangeMerge, HistoryMerge
from tests.support import (
    assert_rows_equal,
    at,
    to_multiset,
    get_executed_plan,
    make_df,
    landed,
    make_simple_enricher,
)


@pytest.fixture
def landing(spark, tmp_path):
    return Table.create(
        spark, str(tmp_path / "landing"), schemas.LANDING, time_column="load_ltz"
    )


@pytest.fixture
def enriched(spark, tmp_path):
    path = str(tmp_path / "enriched")
    return Table.create(
        spark, path, schemas.ENRICHED, time_column="game_event_utc", grain="day"
    )


def append_landing_rows(table, *rows):
    table.append(make_df(table.spark, schemas.LANDING, rows))


def get_input_files(df):
    return set(to_multiset(df.select(F.input_file_name())))


def assert_gamers(enriched, *names):
    assert_rows_equal(enriched.read().select("gamer_name"), [(name,) for name in names])


def test_pending_returns_rows_added_after_stream_creation_without_consuming_them(
    landing,
):
    append_landing_rows(landing, landed("before"))
    stream = ChangeStream.create(landing, "s")
    append_landing_rows(landing)
    assert not stream.has_data()
    append_landing_rows(landing, landed("after"))
    for _ in range(2):
        assert stream.has_data()
        assert_rows_equal(
            ChangeStream.create(landing, "s").pending(), [landed("after")]
        )


def test_unknown_stream_raises_file_not_found(landing):
    with pytest.raises(FileNotFoundError, match="no change stream"):
        ChangeStream(landing, "s").pending()


def test_merge_consumes_rows_and_includes_late_events(spark, landing, enriched):
    merge = ChangeMerge(
        ChangeStream.create(landing, "s"), enriched, make_simple_enricher(spark)
    )
    append_landing_rows(landing, landed("ada"), landed("ada"), landed(None))
    assert merge.run_once()
    append_landing_rows(landing, landed("ada"), landed("late", "2001-01-01"))
    assert merge.run_once()
    version = enriched.version
    assert not merge.run_once()
    assert enriched.version == version and not merge.changes.has_data()
    assert_gamers(enriched, "ada", "ada", None, "late")


@pytest.mark.parametrize(
    "failing_step",
    [(Table, "append"), (ChangeStream, "advance")],
    ids=["write", "position"],
)
def test_crash_recovery_is_exactly_once_when_new_rows_arrive(
    spark, landing, enriched, failing_step
):
    def crash(*args):
        raise RuntimeError("made-up crash")

    stream = ChangeStream.create(landing, "s")
    append_landing_rows(landing, landed("ada"), landed(None))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(*failing_step, crash)
        ChangeMerge(stream, enriched, make_simple_enricher(spark)).run_once()
    assert stream.has_data()
    append_landing_rows(landing, landed("bo"))
    restarted_stream = ChangeStream(Table(spark, landing.path), "s")
    ChangeMerge(
        restarted_stream, Table(spark, enriched.path), make_simple_enricher(spark)
    ).run_once()
    assert not stream.has_data()
    assert_gamers(enriched, "ada", None, "bo")


def test_compaction_and_deletes_preserve_stream_offsets(landing):
    append_landing_rows(landing, landed("a"), landed("test"))
    append_landing_rows(landing, landed("b"))
    slow_stream = ChangeStream.create(landing, "slow")
    append_landing_rows(landing, landed("c"), landed("test"))
    fast_stream = ChangeStream.create(landing, "fast")
    append_landing_rows(landing, landed("d"), landed("test"))
    pending_files = get_input_files(slow_stream.pending())
    assert compact(landing) >= 2
    assert get_input_files(slow_stream.pending()) == pending_files
    assert len(get_input_files(slow_stream.consumed())) == 1
    delete_where(landing, F.col("user_login") == "test")
    assert_rows_equal(landing.read(), map(landed, "abcd"))
    assert_rows_equal(slow_stream.pending(), map(landed, "cd"))
    assert_rows_equal(fast_stream.pending(), map(landed, "d"))


def test_cutover_is_lossless_and_idempotent(spark, landing, enriched):
    append_landing_rows(landing, landed("old"), landed(None))
    history_merge = HistoryMerge(
        landing, enriched, make_simple_enricher(spark), COLUMNS_WITHOUT_LOCAL_TIME
    )
    history_merge.job.resume()
    try:
        history_merge.job.wait_for_first_run()
    finally:
        history_merge.cut_over()
    assert history_merge.job.state == "paused"
    append_landing_rows(landing, landed("old"), landed("new"))
    history_merge.cut_over().run_once()
    expected = [("old", None), (None, None), ("new", at("2024-12-01 13:00"))]
    assert_rows_equal(enriched.read().select("gamer_name", "game_event_ltz"), expected)


def test_stream_can_be_reset_and_dropping_it_unblocks_compaction(landing):
    stream = ChangeStream.create(landing, "s")
    append_landing_rows(landing, landed("a"))
    assert not ChangeStream.create(landing, "s", if_exists="replace").has_data()
    append_landing_rows(landing, landed("b"))
    assert_rows_equal(stream.pending(), [landed("b")])
    assert compact(landing) == 0
    stream.drop()
    assert not stream.exists() and compact(landing) == 2
    with pytest.raises(ValueError, match="joined into one"):
        ChangeStream.create(landing, "s", after_version=2).pending()


def test_pending_uses_partition_pruning_and_state_stays_bounded(
    spark, landing, tmp_path
):
    stream = ChangeStream.create(landing, "s")
    batch_df = make_df(spark, schemas.LANDING, [landed("a")])
    for _ in range(40):
        stream.advance(landing.version)
        landing.append(batch_df)
    assert "PartitionFilters: [isnotnull(load_batch_id" in get_executed_plan(
        stream.pending()
    )
    assert len(stream.pending().inputFiles()) == 1
    sizes = [
        marker.stat().st_size for marker in tmp_path.glob("landing/data/*/_marker.json")
    ]
    assert (
        max(sizes) - min(sizes) < 10
        and len(list(tmp_path.glob("landing/streams/*"))) == 1
    )


def test_compaction_and_empty_loads_do_not_trigger_history_merge(
    spark, landing, enriched
):
    merge = HistoryMerge(landing, enriched, make_simple_enricher(spark))
    for _ in range(2):
        append_landing_rows(landing, landed(None))
    merge.job.run_once()
    assert compact(landing) == 2
    append_landing_rows(landing)
    merge.job.run_once()
    assert_gamers(enriched, None, None)
    for login in "ab":
        append_landing_rows(landing, landed(login))
    assert compact(landing) == 2
    assert merge.run_if_behind() == 4


def test_tables_and_streams_support_hadoop_only_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./all", tmp_path.as_uri()
    )
    landing = Table.create(spark, "viewfs://tables/all/landing", schemas.LANDING)
    stream = ChangeStream.create(landing, "s")
    append_landing_rows(landing, landed("a"), landed("test"))
    stream.advance(landing.version)
    append_landing_rows(landing, landed("b"))
    assert delete_where(landing, F.col("user_login") == "test") == 1
    assert_rows_equal(stream.consumed(), [landed("a")])
    assert_rows_equal(stream.pending(), [landed("b")])
