"""Pseudonymize personal data across a corpus, mapping each entity to a unique keyed surrogate."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.llm.columns import (
    document_key,
    replace_spans,
    sanitize_text,
    join_findings,
)
from daypart.llm.personal_data import (
    GENDERED_KINDS,
    KIND_BY_NAME,
    Mention,
    find_mentions,
    in_format_of,
    propose,
)
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup
from daypart.session import checkpoint_to_shared_dir

_MENTIONS_SCHEMA = "doc_id long, version long, start int, end int, kind string, entity string, surface string"
_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    female_names: Iterable[str] = (),
    male_names: Iterable[str] = (),
) -> DataFrame:
    """Add ``surrogate_text`` and ``replacements`` (spans of ``text`` with their kind and surrogate) to ``docs``.

    Replaces email, IPv4 and IPv6 addresses; phone, card, bank account and social security numbers; and person names
    in cased scripts. Surrogates preserve the kind, the script, each mention's format, and the gender of Latin, Cyrillic
    and Greek names. Each entity maps to the same surrogate in all documents, and that surrogate never collides with
    another surrogate or with an entity in the corpus. The result is deterministic for a given corpus and ``key``.
    Entities are checkpointed to the shared directory in plaintext.

    Person names are detected by a title or a known given name; ``female_names`` and ``male_names`` extend the known
    given names.

    Texts are never truncated and null text stays null. Duplicate rows and rows with a null ``doc_id`` are processed
    normally. Empty input yields empty output, and the added columns overwrite existing columns of the same name.
    """
    extra_names = {
        name.title(): kind
        for kind, names in zip(GENDERED_KINDS, (female_names, male_names))
        for name in names
    }
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    mentions = _infer_genders(
        checkpoint_to_shared_dir(
            texts.mapInArrow(
                partial(_extract_mentions, KIND_BY_NAME | extra_names), _MENTIONS_SCHEMA
            )
        )
    )
    surrogates = ReusableLookup(
        assign_surrogates(mentions.select("kind", "entity").distinct(), key),
        ["kind", "entity"],
    )
    formatted_surrogate = F.arrow_udf(partial(_map_rows, in_format_of), "string")(
        "kind", "surface", "surrogate"
    )
    replacements = surrogates.join(mentions, "inner").select(
        "doc_id",
        "version",
        "start",
        "end",
        "kind",
        formatted_surrogate.alias("surrogate"),
    )
    return join_findings(docs, replacements, _build_replacement_result)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``entity``).

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it collides with a real
    entity, an already assigned surrogate, or the candidate of an entity that sorts earlier.
    """
    pending = checkpoint_to_shared_dir(entities)
    reserved = pending.select(F.col("entity").alias("surrogate"))
    assigned = []
    propose_udf = F.arrow_udf(partial(_map_rows, partial(propose, key)), "string")
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", propose_udf("kind", "entity", F.lit(attempt))
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct("kind", "entity")).alias("winner")
        )
        accepted = deduplicated.join(
            never_broadcast(reserved), "surrogate", "left_anti"
        ).select("winner.*", "surrogate")
        assigned.append(checkpoint_to_shared_dir(accepted))
        pending = checkpoint_to_shared_dir(
            pending.join(never_broadcast(assigned[-1]), ["kind", "entity"], "left_anti")
        )
        if not pending.count():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("surrogate"))
    raise RuntimeError(
        f"The corpus holds so many values of kind {pending.first().kind} that no surrogate is free."
    )


def _infer_genders(mentions: DataFrame) -> DataFrame:
    """Assign ungendered mentions of a given name its most frequent gender in the corpus, so they share a surrogate."""
    gendered = mentions.filter(F.col("kind").isin(*GENDERED_KINDS))
    gender_lookup = ReusableLookup(
        gendered.groupBy("entity").agg(
            F.mode("kind", deterministic=True).alias("usual")
        ),
        ["entity"],
    )
    kind = F.coalesce(F.when(F.col("kind") == "given_name", F.col("usual")), "kind")
    return gender_lookup.join(mentions, "left").withColumn("kind", kind).drop("usual")


def _build_replacement_result(replacements: Column) -> Column:
    text = F.when(
        F.col("text").isNotNull(),
        replace_spans(sanitize_text(), replacements, lambda span: span.surrogate),
    )
    return F.struct(replacements.alias("replacements"), text.alias("surrogate_text"))


def _map_rows(function, *columns):
    return pa.array(
        map(function, *(column.to_pylist() for column in columns)), pa.string()
    )


def _extract_mentions(
    kind_of_name: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    field_types = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string())
    for batch in batches:
        mentions_per_text = (
            find_mentions(text.as_py(), kind_of_name) for text in batch["text"]
        )
        records = [
            (row_index, *mention)
            for row_index, mentions in enumerate(mentions_per_text)
            for mention in mentions
        ]
        if records:
            row_indices, *fields = zip(*records, strict=True)
            keys = {
                name: batch[name].take(list(row_indices))
                for name in ("doc_id", "version")
            }
            yield pa.record_batch(
                keys
                | dict(
                    zip(
                        Mention._fields, map(pa.array, fields, field_types), strict=True
                    )
                )
            )
