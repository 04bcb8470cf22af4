"""Column expressions for text and text spans. A span is a struct with ``start`` and an exclusive ``end``.

All expressions run in roughly linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup
from daypart.session import checkpoint_to_shared_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(is_short: bool = False) -> list[Column]:
    """Return ``doc_id`` and ``version``, a 64-bit hash that distinguishes texts with the same id or a null id.

    With ``is_short`` the hash has 32 bits, so expect a collision at about 80,000 texts per id. Use it only in
    operators that ignore rows with a null id.
    """
    version = F.hash("text") if is_short else F.xxhash64("text")
    return [F.col("doc_id").cast("long").alias("doc_id"), version.alias("version")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once per row."""
    field_names = df.select(struct_col).schema[0].dataType.names
    other_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_fields: Callable[[Column], Column],
    are_common: bool = False,
) -> DataFrame:
    """Left join ``findings`` to their documents on ``document_key`` and add the columns from ``build_fields``.

    ``build_fields`` receives a document's distinct findings as a sorted, possibly empty array of structs. Set
    ``are_common`` when findings are a sizeable share of the corpus, so that they are never broadcast. Otherwise they
    are broadcast if their measured size is small enough.
    """
    max_name_len = max(map(len, docs.columns))
    key_col = "key".rjust(max_name_len + 1, "_")
    findings_col = "found".rjust(max_name_len + 1, "_")
    finding = F.struct(
        *(name for name in findings.columns if name not in ("doc_id", "version"))
    )
    findings_by_doc = findings.groupBy(
        F.struct("doc_id", "version").alias(key_col)
    ).agg(F.sort_array(F.collect_set(finding)).alias(findings_col))
    is_short = findings.schema["version"].dataType == IntegerType()
    keyed_docs = docs.withColumn(key_col, F.struct(*document_key(is_short)))
    if are_common:
        joined = keyed_docs.join(
            never_broadcast(checkpoint_to_shared_dir(findings_by_doc)), key_col, "left"
        )
    else:
        joined = ReusableLookup(findings_by_doc, [key_col]).join(keyed_docs, "left")
    return with_struct_fields(
        joined, build_fields(F.coalesce(findings_col, F.array()))
    ).drop(key_col, findings_col)


def span(start: Column, end: Column, **fields: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items()),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling. ``combine`` must have 0 as its identity."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - offset), F.lit(0))
            ),
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a ``value`` field.

    The pattern must not match the empty string.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        ends = running(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds.start, bounds.end
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: span(start, end)
        )

    return let(
        spans,
        lambda array: let(
            span(F.sort_array(array.start), F.sort_array(array.end)),
            merge_sorted_bounds,
        ),
    )


def between(data: Column, spans: Column, width: int = 1) -> Column:
    """Return the segments of binary ``data`` before, between and after sorted spans given in ``width``-byte units."""

    def get_segment(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1).end * width, F.lit(0))
        end = F.coalesce(F.get(spans, i).start * width, F.length(data))
        return F.substring(data, start + 1, end - start)

    return F.transform(F.sequence(F.lit(0), F.size(spans)), get_segment)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda s: _from_utf32(
                F.substring(data, s.start * 4 + 1, (s.end - s.start) * 4)
            ),
        )

    return let(F.when(F.size(spans) > 0, F.encode(text, "UTF-32")), slice_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of the text with ``replacement(span)``. Spans must be sorted and disjoint."""

    def rebuild_text(span_array: Column) -> Column:
        gaps = let(
            F.encode(text, "UTF-32"), lambda data: between(data, span_array, width=4)
        )
        segments = F.zip_with(
            gaps,
            span_array,
            lambda gap, s: F.concat_ws(
                "", _from_utf32(gap), F.when(s.isNotNull(), replacement(s))
            ),
        )
        return F.when(F.size(span_array) > 0, F.array_join(segments, "")).otherwise(
            text
        )

    return let(spans, rebuild_text)


def _from_utf32(data: Column) -> Column:
    """Decode UTF-32. The decoder strips a leading byte order mark, so prepend one to preserve any in the text."""
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), data), "UTF-32")
