"""Readers for staged files in strict JSON and line-delimited text formats.

A file is well-formed JSON if, after decompression for ``.gz`` files, it is valid UTF-8 and contains exactly
one standard JSON value with no duplicate object keys. Its records are the elements of the top-level array,
or the value itself if it is not an array. Null-valued keys are preserved. A malformed file produces no records.

There is no file size limit, since large files are split into chunks before parsing.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.strict_json import with_parsed_json
from daypart.operators.frames import with_columns_evaluated_once
from daypart.sources import file_tasks
from daypart.sources.file_tasks import BAD_JSON, BAD_UTF8

OK = "ok"

_CHUNK_SCHEMA = "file_path string, modified_at timestamp, content binary, fault string, before long, total long"


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``file_path``, ``verdict`` and ``record_count`` (null unless the verdict is ``ok``)."""
    return (
        _parse_files(files_df)
        .filter(F.col("before") == 0)
        .select("file_path", "verdict", "record_count")
    )


def read_records(files_df: DataFrame, keep_every_file: bool = False) -> DataFrame:
    """Return one row per record, with file metadata, a 1-based ``row_no`` and the ``record`` as a variant.

    With ``keep_every_file``, each file, even a malformed one, also produces a placeholder row with a null ``row_no``.
    """
    chunks_df = _parse_files(files_df)
    records = F.col("records")
    first_row_no = F.col("before") + 1
    if keep_every_file:
        is_first_chunk = F.col("before") == 0
        records = F.when(
            is_first_chunk,
            F.concat(F.array(F.lit(None)), F.coalesce(records, F.array())),
        ).otherwise(records)
        first_row_no = F.when(is_first_chunk, 0).otherwise(first_row_no)
    exploded_df = chunks_df.select("*", F.posexplode(records).alias("place", "record"))
    row_no = F.nullif(first_row_no + F.col("place"), F.lit(0)).alias("row_no")
    return exploded_df.select(
        "file_path", "modified_at", "verdict", "record_count", row_no, "record"
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line, with ``file_path``, a 1-based ``line_no`` and ``line``.

    Lines end at LF, CRLF or CR. Files with invalid gzip or UTF-8 data produce no rows.
    """
    lines = F.regexp_extract_all("text", F.lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)
    return (
        _read_text_chunks(files_df, file_tasks.line_pieces)
        .filter(F.is_valid_utf8("text"))
        .select("file_path", "before", F.posexplode(lines).alias("place", "line"))
        .select(
            "file_path", (F.col("before") + F.col("place") + 1).alias("line_no"), "line"
        )
    )


def _read_text_chunks(
    files_df: DataFrame, splitter: file_tasks.FileSplitter
) -> DataFrame:
    """Return the ``text`` of each small file or large-file chunk, with its record or line offset in ``before``.

    Only files that are compressed, large or missing inline content are processed in Python.
    """
    if "is_plain" in files_df.columns:
        is_plain = F.col("is_plain")
    else:
        is_plain = ~F.col("file_path").endswith(".gz") & (
            F.octet_length("content") <= file_tasks.PIECE_BYTES
        )
    plain_df = files_df.filter(is_plain).select(
        "file_path", "modified_at", "content", F.lit(0).cast("long").alias("before")
    )
    extracted_df = files_df.filter(~is_plain).mapInArrow(
        partial(file_tasks.open_files, splitter, file_tasks.PIECE_BYTES), _CHUNK_SCHEMA
    )
    chunks_df = plain_df.unionByName(extracted_df, allowMissingColumns=True)
    return with_columns_evaluated_once(
        chunks_df, text=F.col("content").cast("string")
    ).drop("content")


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files into ``records``, returning one row per file, or per chunk of a valid large file."""
    parsed_df = with_parsed_json(
        _read_text_chunks(files_df, file_tasks.json_pieces), F.col("text"), "value"
    )
    value = F.col("value")
    verdict = F.coalesce(
        "fault",
        F.when(~F.is_valid_utf8("text"), BAD_UTF8).when(value.isNull(), BAD_JSON),
        F.lit(OK),
    )
    records = F.coalesce(value.try_cast("array<variant>"), F.array(value))
    validated_df = with_columns_evaluated_once(
        parsed_df, verdict=verdict, records=records
    )
    is_valid = F.col("verdict") == OK
    return validated_df.withColumns(
        {
            "records": F.when(is_valid, F.col("records")),
            "record_count": F.when(
                is_valid, F.coalesce("total", F.array_size("records"))
            ),
        }
    )
