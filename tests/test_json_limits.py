"""Tests for well-formed JSON that exceeds Spark's parser limits. All records, valid or corrupted, are synthetic."""

import io
import json
from decimal import Decimal

import pytest

from daypart import schemas
from daypart.functions.strict_json import UnstorableJsonError, json_text, record_count
from daypart.plans.loading.jobs import load_raw
from daypart.plans.logs.views import logs_v1, logs_v2
from daypart.plans.staging import scans
from daypart.sources.file_tasks import split_json_array
from daypart.sources.stage import FolderStage
from tests.support import assert_rows_equal, collect_dicts, make_df, write_staged_file

MEMBERS = {
    "long_string": f'"trace": "{"x" * 20_100_000}"',
    "long_key": f'"{"k" * 50_001}": 1',
    "long_number": f'"n": {"9" * 1001}',
    "deep": f'"n": {"[" * 1001}1e400{"]" * 1001}',
    "numbers": f'"n": [1e400, -1E-400, 0.{"3" * 45}, 1.2345678901234567891e5, 2e3, 7], "s": "1e400, \\" 1e400]"',
}
RECORDS = {
    name: f'{{"user_login": "{name}", "agent": "v1", {member}}}'
    for name, member in MEMBERS.items()
}
LOGINS = ["1" * 40 + "2", "1" * 40 + "3", "1e400", '{"id":-1e400}']


def parse_json_lossless(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def test_files_over_parser_limits_load_losslessly_unless_malformed(spark, tmp_path):
    for name, record in RECORDS.items():
        write_staged_file(
            tmp_path, f"stage/{name}", f'[{record}, {{"user_login": "ada"}}]'.encode()
        )
        write_staged_file(
            tmp_path, f"stage/{name}_twice", f'[{record[:-1]}, "agent": 2}}]'.encode()
        )
    malformed_files = {
        "zero": f"[0{'1' * 50}]",
        "key": "{1e400: 1}",
        "signs": "[1-1e400]",
        "open": "[" * 100_000,
    }
    for name, text in malformed_files.items():
        write_staged_file(tmp_path, f"stage/{name}", text.encode())
    stage = FolderStage(spark, str(tmp_path / "stage"))
    rejected = [
        (name, "bad_json", None)
        for name in [*malformed_files, *(f"{name}_twice" for name in RECORDS)]
    ]
    assert_rows_equal(
        scans.validate(stage), [(name, "ok", 2) for name in RECORDS] + rejected
    )

    raw_df = load_raw(spark, stage, str(tmp_path / "raw")).read()
    stored_records = [
        parse_json_lossless(row["text"])
        for row in collect_dicts(raw_df.select(json_text("raw_log").alias("text")))
    ]
    assert len(stored_records) == 2 * len(RECORDS)
    assert [
        name
        for name, record in RECORDS.items()
        if parse_json_lossless(record) not in stored_records
    ] == []


def test_views_read_records_over_parser_limits_without_precision_loss(spark):
    texts = [*RECORDS.values(), *(f'{{"user_login": {login} }}' for login in LOGINS)]
    raw_df = make_df(spark, schemas.RAW_TEXT, [(text,) for text in texts]).repartition(
        2
    )
    assert_rows_equal(
        logs_v1(raw_df).select("user_login"),
        [(login,) for login in [*RECORDS, *LOGINS]],
    )
    assert_rows_equal(
        logs_v2(raw_df).select("user_login"), [(login,) for login in LOGINS]
    )


def test_out_of_range_number_keeps_json_type_in_staged_files(spark, tmp_path):
    write_staged_file(tmp_path, "a.json", b'{"user_login": 1e400, "agent": "1e400"}')
    stage = FolderStage(spark, str(tmp_path))
    assert_rows_equal(
        scans.scan_json(stage).select("user_login", "agent"), [("1e400", "1e400")]
    )
    field_types_df = scans.profile_fields(stage).select("field_name", "json_type")
    assert_rows_equal(field_types_df, [("user_login", "number"), ("agent", "string")])


def test_unstorable_record_raises_instead_of_being_reported_as_malformed():
    for valid_json in (
        b'["' + b"x" * 500 + b'"]',
        b'{"a": [' + b"true, " * 100 + b"1]}",
    ):
        with pytest.raises(UnstorableJsonError):
            list(split_json_array(io.BytesIO(valid_json), 10, longest=100))
    assert list(split_json_array(io.BytesIO(b'{"a": 1}\n' * 50), 10, longest=100)) == [
        b""
    ]
    with pytest.raises(UnstorableJsonError):
        record_count("[" * 100_000 + "]" * 100_000)
