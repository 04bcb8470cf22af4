"""Strict and lossless JSON parsing on top of Spark's variant parser.

``try_parse_json`` rejects duplicate keys, leading zeros and trailing commas, but needs three workarounds:

- It ignores content after the first value. The text is therefore wrapped in an envelope, ``[<text>, <its hash>]``,
  whose second element equals the hash only if the text was exactly one value.
- It rounds numbers that fit neither a decimal nor a double. These are stored as strings with a marker prefix, and
  ``text_field``, ``json_text`` and ``json_type`` treat them as numbers.
- It rejects very long strings and keys and very deep nesting. Long inputs that it rejects fall back to a Python parser.
"""

import itertools
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

from daypart.operators.frames import with_columns_evaluated_once

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_VARIANT_BYTES = 128 << 20

# Two Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0\ufdef"

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_EXCESS_DIGITS_PATTERN = r"-?\d(?:[\d.]{38}|[\d.]{15,}+[eE]|[\d.]*+[eE][-+]?\d{3})"
_LOSSY_NUMBER_PRECHECK_PATTERN = rf'[:,\[](?!")\s*+{_EXCESS_DIGITS_PATTERN}'
_LOSSY_NUMBER_PATTERN = (
    rf"(?={_EXCESS_DIGITS_PATTERN}){_NUMBER_PATTERN}(?=\s*+(?:[,\]}}]|\z))"
)
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{STRING_PATTERN}|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++)*+)({_LOSSY_NUMBER_PATTERN})'

# Nesting depth is the parser's tightest limit, and shorter inputs cannot reach it.
_MIN_OVER_LIMIT_LENGTH = 1998
_MAX_NESTING_DEPTH = 2500

# Templates for SQL functions that take a variant.
_SQL_FUNCTIONS = {
    "json_text": f"""regexp_replace(to_json({{0}}), '"{_NUMBER_MARKER}([^"]*)"', '$1')""",
    "json_type": f"""
        CASE substr(replace(substr(to_json({{0}}), 1, 3), '"{_NUMBER_MARKER}', '0'), 1, 1)
        WHEN '"' THEN 'string' WHEN '{{{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE if({{0}} IS NULL, NULL, 'number') END""",
}


class UnstorableJsonError(RuntimeError):
    """Raised when a JSON value, even if well-formed, exceeds the limits of the variant type."""


class _WideVariantBuilder(VariantBuilder):
    """Variant builder that supports four-byte offsets, as the format and the JVM do. PySpark's allows only three."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, (value.bit_length() + 7) // 8)


def with_parsed_json(
    df: DataFrame, text: Column, name: str, data_type: str = "variant"
) -> DataFrame:
    """Parse ``text`` into column ``name``; null unless it is exactly one valid JSON value matching ``data_type``."""
    quoted_text = F.regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    lossless_text = F.when(
        F.concat(F.lit("["), text).rlike(_LOSSY_NUMBER_PRECHECK_PATTERN), quoted_text
    ).otherwise(text)
    checksum = F.xxhash64(text)
    envelope = F.try_parse_json(
        F.concat(
            F.lit("["), lossless_text, F.lit(","), checksum.cast("string"), F.lit("]")
        )
    )
    is_single_value = F.try_variant_get("_envelope", "$[1]", "long") == checksum
    value = F.when(is_single_value, F.try_variant_get("_envelope", "$[0]", data_type))
    parsed_df = with_columns_evaluated_once(
        df.withColumn("_envelope", envelope), _value=value
    )

    needs_fallback = (
        F.col("_value").isNull()
        & (F.octet_length(text) >= _MIN_OVER_LIMIT_LENGTH)
        & F.is_valid_utf8(text)
    )
    fallback_value = F.arrow_udf(_parse_beyond_limits, VariantType())(
        F.when(needs_fallback, lossless_text)
    )
    resolved_value = F.coalesce("_value", fallback_value.try_cast(data_type))
    return with_columns_evaluated_once(parsed_df, **{name: resolved_value}).drop(
        "_envelope", "_value"
    )


def strip_number_markers(text: Column) -> Column:
    """Remove number markers from a parsed value cast to a string, restoring the original numeric literals."""
    return F.when(
        text.contains(_NUMBER_MARKER),
        F.regexp_replace(text, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"),
    ).otherwise(text)


def text_field(record: Column | str, name: str) -> Column:
    """Extract a top-level variant field as text: strings unquoted, other values as compact JSON.

    Return null if the field is missing or JSON null, or if the record is not an object. Names are case-sensitive.
    """
    return strip_number_markers(F.try_variant_get(record, f'$["{name}"]', "string"))


def json_text(column_name: str) -> Column:
    """Serialize a variant as compact JSON."""
    return F.expr(_SQL_FUNCTIONS["json_text"].format(f"`{column_name}`"))


def json_type(column_name: str) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    return F.expr(_SQL_FUNCTIONS["json_type"].format(f"`{column_name}`"))


def register_json_functions(spark: SparkSession) -> None:
    """Register ``json_text`` and ``json_type`` as SQL functions."""
    for name, body in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(v VARIANT) RETURNS STRING RETURN {body.format('v')}"
        )


def record_count(text: str) -> int | None:
    """Return the top-level array length, 1 for a non-array, or None if the text is not a single valid JSON value."""

    def reject(reason: object) -> None:
        raise ValueError(reason)

    def check_unique_keys(pairs: list) -> None:
        return None if len(dict(pairs)) == len(pairs) else reject("a repeated key")

    try:
        value = json.loads(
            text,
            object_pairs_hook=check_unique_keys,
            parse_constant=reject,
            parse_int=len,
            parse_float=len,
        )
    except ValueError:
        return None
    except RecursionError:
        if sum(_nesting_deltas(text)):
            return None
        raise UnstorableJsonError(
            f"A value is nested more than {_MAX_NESTING_DEPTH} levels deep."
        ) from None
    return len(value) if isinstance(value, list) else 1


def _nesting_deltas(text: str) -> list[int]:
    return [
        1 if bracket in "[{" else -1
        for bracket in re.findall(rf"{STRING_PATTERN}|([\[\]{{}}])", text)
        if bracket
    ]


def _parse_beyond_limits(texts: pa.Array) -> pa.Array:
    variant_type = to_arrow_type(VariantType())
    if texts.null_count == len(texts):
        return pa.array([None], variant_type).take(pa.repeat(0, len(texts)))
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * _MAX_NESTING_DEPTH))

    def parse(text: str | None) -> dict | None:
        if text is None or record_count(text) is None:
            return None
        if (
            max(itertools.accumulate(_nesting_deltas(text)), default=0)
            > _MAX_NESTING_DEPTH
        ):
            raise UnstorableJsonError(
                f"A value is nested more than {_MAX_NESTING_DEPTH} levels deep."
            )
        value, metadata = _WideVariantBuilder(MAX_VARIANT_BYTES).build(text)
        return {"value": value, "metadata": metadata}

    return pa.array(map(parse, texts.to_pylist()), variant_type)
