"""Queries that run each corpus operator on its full input table with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.llm.arrays import use_small_batches
from daypart.llm.columns import sanitize_text
from daypart.llm.decontamination import find_leaks
from daypart.llm.paragraph_dedup import remove_repeated_paragraphs
from daypart.llm.quality import LINE_FAILURE_REASONS, clean_lines
from daypart.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from daypart.llm.sentence_pieces import PieceCodec
from daypart.llm.simhash import near_duplicate_groups
from daypart.llm.suffix_dedup import remove_repeated_bytes
from daypart.llm.surrogates import replace_personal_data
from daypart.llm.token_counts import PrefixCounter
from daypart.llm.url_filter import Rule, filter_urls
from daypart.sources.inputs import InputTables

log = logging.getLogger(__name__)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SURROGATE_KEY_SETTING = "spark.daypart.surrogateSecret"
_DEMO_KEY = "a public key, for trials only"

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, failed line counts by reason, and whether it is kept."""
    return clean_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{reason}_lines" for reason in LINE_FAILURE_REASONS),
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document, and list the documents where they first occur."""
    return remove_repeated_paragraphs(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.col("n_removed_chars") > 0).alias("has_repeats"),
        F.size("removed").cast("long").alias("n_spans"),
        "n_removed_chars",
        "copied_from",
        F.col("deduplicated_text").alias("text"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates. Set ``spark.daypart.surrogateSecret`` to a secret key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates.",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(
        _read_documents(spark, data_dir), (key or _DEMO_KEY).encode()
    ).select(
        "doc_id",
        F.size("replacements").cast("long").alias("n_replaced"),
        "replacements",
        F.col("surrogate_text").alias("text"),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Count each document's bytes in ``length``-byte substrings shared with an earlier document, and hash the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(_read_documents(spark, data_dir), length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentencepiece_sampling(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL, seed: int = 0
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check whether it decodes back to the original text."""
    encoded = PieceCodec(spark, model).encode(
        _read_documents(spark, data_dir), seed=seed
    )
    return encoded.select(
        "doc_id",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Return each document's token count and how many of its characters fit within ``limit`` tokens."""
    counts = PrefixCounter(spark, tokenizer).count(
        _read_documents(spark, data_dir), limit
    )
    return counts.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts by kind, a digest of the full pattern-match spans, and all spans."""
    model = RandomnessModel.train(
        build_training_samples(InputTables(spark, data_dir)["documents"])
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(
        _read_documents(spark, data_dir), model, whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on URL rules or its host's trust and distrust scores."""
    return filter_urls(InputTables(spark, data_dir)["pages"], URL_RULES)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matched items and their locations."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), InputTables(spark, data_dir)["benchmark"]
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        "leaks",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return InputTables(spark, data_dir).spread("documents").select("doc_id", "text")
