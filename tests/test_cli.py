import re
import signal

import pytest

from daypart.cli import main
from daypart.sources.table import Table
from daypart.streaming.refresh import EventDrivenRefresh
from tests.support import assert_rows_equal, write_staged_file, record, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def stage(tmp_path):
    write_staged_file(tmp_path / "stage", "live/a.json", [record("ada")])
    # Deliberately truncated so that the file is rejected.
    write_staged_file(tmp_path / "stage", "live/cut.json", b"[{")
    return tmp_path / "stage"


@pytest.fixture
def ranges(tmp_path):
    full_ipv4_range = {
        "start_ip_int": 0,
        "end_ip_int": 2**32 - 1,
        "timezone": "Asia/Tokyo",
    }
    return (
        f"{write_tables(tmp_path, ip_locations=[full_ipv4_range])}/ip_locations.parquet"
    )


def test_lists_queries_with_descriptions(run):
    assert "Pair each login with its logoff." in run("queries")


def test_query_accepts_settings_and_writes_output(spark, run, odd_dir, tmp_path):
    run(
        "query",
        "login_search",
        odd_dir,
        "--set",
        "piece=Gue",
        "--output",
        tmp_path / "found",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "found")).select("user_login").distinct(),
        [("Guest",)],
    )
    with pytest.raises(SystemExit, match="It has: piece"):
        run("query", "login_search", odd_dir, "--set", "text=Gue")


def test_sql_registers_tables_typed_views_and_ip_functions(
    spark, run, stage, odd_dir, tmp_path
):
    run("load", stage, tmp_path / "raw")
    statement = """
        SELECT raw_log:user_login::string, parse_ip(ip_address).ipv4, ip_to_join_key(ip_address), tod_name
        FROM raw_typed JOIN time_of_day_lu ON hour = hour(datetime_iso8601)
    """
    run(
        "sql",
        statement,
        "--table",
        f"raw={tmp_path}/raw",
        "--data-dir",
        odd_dir,
        "--output",
        tmp_path / "out",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("ada", 167772161, 2560, "part 2")]
    )


def test_commands_report_loaded_rows_and_rejected_files(run, stage, tmp_path):
    assert "bad_json" in run("inspect", stage, "verdicts")
    run("load", stage, tmp_path / "landing", "--landing", "--prefix", "live/")
    assert "ada" in run("show", tmp_path / "landing")
    assert "live/cut.json" in run("rejected", tmp_path / "landing")
    assert "malformed" in run("status", stage, tmp_path / "landing")


@pytest.mark.parametrize(
    "command", [["build"], ["refresh"], ["refresh", "--full-history"]], ids=" ".join
)
def test_pipeline_loads_staged_files_into_enriched_table(
    spark, run, stage, ranges, tmp_path, command
):
    run(*command, stage, ranges, tmp_path / "tables")
    write_staged_file(stage, "live/b.json", [record("bo")])
    run(*command, stage, ranges, tmp_path / "tables")
    assert "/enriched/data/" in run("compact", tmp_path / "tables" / "enriched")
    table = Table(spark, str(tmp_path / "tables" / "enriched"))
    assert table.grain == "day"
    enriched = table.read()
    assert_rows_equal(
        enriched.select("gamer_name", "tod_name"),
        [("ada", "Early evening"), ("bo", "Early evening")],
    )


def test_continuous_refresh_reports_status_until_sigterm(
    run, stage, ranges, tmp_path, monkeypatch
):
    handlers = {}
    jobs = []
    original_status = EventDrivenRefresh.status

    def request_stop_and_get_status(job):
        jobs.append(job)
        handlers[signal.SIGTERM]()
        return original_status(job)

    monkeypatch.setattr(signal, "signal", handlers.__setitem__)
    monkeypatch.setattr(EventDrivenRefresh, "status", request_stop_and_get_status)
    assert "running" in run("refresh", stage, ranges, tmp_path / "tables", "--every", 1)
    assert [job.pipe.state for job in jobs] == ["paused"]
    assert "paused" in run("status", stage, tmp_path / "tables" / "landing")
    assert "resume" in run("runs", tmp_path / "tables" / "landing")


def test_status_reports_state_backlog_and_last_run_across_invocations(
    run, stage, ranges, tmp_path
):
    landing = tmp_path / "tables" / "landing"
    run("refresh", stage, ranges, tmp_path / "tables")
    write_staged_file(stage, "live/b.json", [record("bo")])
    assert re.search(r"running *\|1 *\|\d{4}-\d\d-\d\d ", run("status", stage, landing))
    run("load", stage, landing, "--landing")
    assert "live/b.json" in run("stream", landing, "enrichment", "peek")
    run("stream", landing, "enrichment", "reset")
    run("delete", landing, "--where", "user_login = 'ada'")
    run("repair", stage, landing)
    assert re.findall(
        r"live/\w.json", run("stream", landing, "enrichment", "peek")
    ) == ["live/a.json"]


def test_sql_queries_full_staged_records_without_loading(spark, run, stage, tmp_path):
    write_staged_file(
        stage, "live/deep/b.json", [record("bo") | {"device": {"mods": ["hd"]}}]
    )
    statement = "SELECT file_path, row_no, record:device.mods[0]::string FROM files"
    run(
        "sql",
        statement,
        "--stage",
        f"files={stage}",
        "--prefix",
        "live/deep",
        "--output",
        tmp_path / "out",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("live/deep/b.json", 1, "hd")]
    )


def test_dml_commands_modify_stored_table(spark, run, stage, tmp_path):
    landing = tmp_path / "landing"
    backup = tmp_path / "backup"
    raw = tmp_path / "raw"

    def assert_events(*events):
        assert_rows_equal(
            Table(spark, str(landing)).read().select("user_event"),
            [(event,) for event in events],
        )

    run("load", stage, landing, "--landing")
    run("load", stage, raw)
    run("insert", raw, "--json", '{"user_login": "bo"}')
    assert (
        run("delete", raw, "--where", "json_text(raw_log) LIKE '%bo%'")
        == "1 rows deleted\n"
    )
    assert run("clone", landing, backup) == "1 rows copied\n"
    with pytest.raises(FileExistsError):
        run("clone", landing, backup)
    join_args = [
        "--table",
        f"raw={raw}",
        "--source",
        "TABLE raw_typed",
        "--on",
        "user_login=user_login",
    ]
    run("update", landing, "--set", "user_event=upper(user_event)", *join_args)
    run(
        "update",
        landing,
        "--set",
        "user_event=user_event || '=1'",
        "--where",
        "ip_to_int(ip_address) > 0",
    )
    assert_events("LOGIN=1")
    assert run("truncate", landing) == "1 rows deleted\n"
    assert_events()
    for _ in range(2):
        run(
            "insert",
            landing,
            "--table",
            f"backup={backup}",
            "--source",
            "TABLE backup",
            "--key",
            "user_login",
        )
    assert_events("login")
