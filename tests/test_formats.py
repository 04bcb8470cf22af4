"""Tests for reading staged files. All corrupted files and strings are synthetic."""

import io
import json
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypart import schemas
from daypart.plans.staging import queries
from daypart.sources import file_tasks
from daypart.sources.file_tasks import split_json_array
from daypart.sources.formats import validate_files, read_records
from tests import brute_force
from tests.odd_tables import MALFORMED_FILES, EDGE_CASE_FILES
from tests.support import (
    assert_rows_equal,
    to_multiset,
    collect_dicts,
    make_df,
    read_table,
)

TRICKY_TEXT = st.text('a,[]{}"\\ \u661f', max_size=4)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(TRICKY_TEXT, children, max_size=3),
    max_leaves=12,
)
JSON_LIKE = st.lists(
    st.sampled_from([*'[[]],,{} 10:"', '"a"', '{"a":1}', "null"]), max_size=9
).map("".join)
TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def expected_file_verdicts(files):
    parsed = (
        (file["file_path"], *brute_force.parse_file(file["file_path"], file["content"]))
        for file in files
    )
    return [
        (path, verdict, None if records is None else len(records))
        for path, verdict, records in parsed
    ]


def test_validation_rejects_malformed_files_and_accepts_edge_cases(spark):
    files = [
        (name, None, content)
        for name, content in (MALFORMED_FILES | EDGE_CASE_FILES).items()
    ]
    valid_df = validate_files(make_df(spark, schemas.STAGE_FILES, files)).filter(
        "verdict = 'ok'"
    )
    assert {
        row["file_path"] for row in collect_dicts(valid_df.select("file_path"))
    } == set(EDGE_CASE_FILES)


@given(st.lists(JSON_LIKE, min_size=100, max_size=150))
@settings(max_examples=5, deadline=None, database=None)
def test_validation_matches_strict_parser_on_json_like_input(spark, texts):
    files = [
        {"file_path": str(n), "content": text.encode()} for n, text in enumerate(texts)
    ]
    validation_df = validate_files(make_df(spark, schemas.STAGE_FILES, files))
    assert_rows_equal(validation_df, expected_file_verdicts(files))


@given(
    st.lists(JSON_VALUES, max_size=8), st.integers(1, 30), st.sampled_from([None, 1])
)
@settings(database=None)
def test_split_json_array_preserves_elements_and_order(values, chunk_bytes, indent):
    chunks = list(
        split_json_array(
            io.BytesIO(json.dumps(values, indent=indent, ensure_ascii=False).encode()),
            chunk_bytes,
        )
    )
    assert [value for chunk in chunks for value in json.loads(chunk)] == values
    if chunk_bytes == 1:
        assert len(chunks) == max(len(values), 1)


@given(JSON_LIKE, st.integers(1, 5))
@settings(max_examples=1000, database=None)
def test_split_json_array_preserves_validity(array_body, chunk_bytes):
    content = f"[{array_body}]".encode()
    all_valid = all(
        brute_force.parse_file("", chunk)[0] == "ok"
        for chunk in split_json_array(io.BytesIO(content), chunk_bytes)
    )
    assert all_valid == (brute_force.parse_file("", content)[0] == "ok")


def test_chunked_parsing_preserves_verdicts_and_records(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(file_tasks, "PIECE_BYTES", 3)
    files = read_table(odd_dir, "stage_files")
    assert_rows_equal(
        queries.json_format_strict(spark, odd_dir), expected_file_verdicts(files)
    )
    assert_rows_equal(
        queries.stage_json_scan(spark, odd_dir), brute_force.parse_staged_records(files)
    )


def test_read_records_preserves_null_fields(spark):
    files_df = make_df(
        spark, schemas.STAGE_FILES, [("a.json", None, b'[{"agent": null}, null]')]
    )
    assert_rows_equal(
        read_records(files_df).select("row_no", F.to_json("record")),
        [(1, '{"agent":null}'), (2, "null")],
    )


def test_validation(spark, data_dir):
    assert_rows_equal(
        queries.json_format_strict(spark, data_dir),
        expected_file_verdicts(read_table(data_dir, "stage_files")),
    )


def test_json_scan(spark, data_dir):
    expected = brute_force.parse_staged_records(read_table(data_dir, "stage_files"))
    assert_rows_equal(queries.stage_json_scan(spark, data_dir), expected)


def test_file_lineage(spark, data_dir):
    expected = brute_force.parse_typed_records(read_table(data_dir, "stage_files"))
    assert_rows_equal(queries.stage_file_lineage(spark, data_dir), expected)


def test_record_sql_returns_raw_records_and_nested_fields(spark, data_dir):
    def get_typed_field(value, key, allowed_types):
        field_value = value.get(key) if isinstance(value, dict) else None
        return field_value if type(field_value) in allowed_types else None

    def build_expected_row(row):
        record = row["record"]
        new_keys = (
            set(record) - set(brute_force.FIELDS) if isinstance(record, dict) else ()
        )
        return row | {
            "raw_log": json.dumps(record, sort_keys=True),
            "new_keys": ",".join(sorted(new_keys)),
            "device_agent": get_typed_field(
                get_typed_field(record, "device", [dict]), "agent", [str]
            ),
            "first_mod": get_typed_field(
                dict(enumerate(get_typed_field(record, "mods", [list]) or [])), 0, [str]
            ),
            "ping_ms": get_typed_field(record, "ping_ms", [int, float]),
        }

    result_df = queries.stage_record_sql(spark, data_dir)
    rows = [
        row | {"raw_log": json.dumps(json.loads(row["raw_log"]), sort_keys=True)}
        for row in collect_dicts(result_df)
    ]
    assert to_multiset(rows) == to_multiset(
        map(
            build_expected_row,
            brute_force.parse_staged_records(read_table(data_dir, "stage_files")),
        ),
        result_df.columns,
    )


def test_text_scan(spark, data_dir):
    expected = []
    for file in read_table(data_dir, "stage_files"):
        lines = re.split(
            r"\r\n|\r|\n",
            brute_force.decode(file["file_path"], file["content"])[1] or "",
        )
        lines = lines if lines[-1] else lines[:-1]
        expected += [
            (file["file_path"], n, line.split(",")[0])
            for n, line in enumerate(lines, start=1)
        ]
    assert_rows_equal(queries.stage_text_scan(spark, data_dir), expected)


def test_schema_profile(spark, data_dir):
    occurrences_by_field = defaultdict(list)
    for row in brute_force.parse_staged_records(read_table(data_dir, "stage_files")):
        prefix = row["file_path"].split("/")[0] if "/" in row["file_path"] else ""
        for name, value in (
            row["record"].items() if isinstance(row["record"], dict) else ()
        ):
            occurrences_by_field[
                prefix, name, TYPE_NAMES.get(type(value), "null")
            ].append((row["modified_at"], row["file_path"]))
    expected = [
        (*key, len(entries), len(set(entries)), min(entries)[0], max(entries)[0])
        for key, entries in occurrences_by_field.items()
    ]
    assert_rows_equal(queries.feed_schema_profile(spark, data_dir), expected)
