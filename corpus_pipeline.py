"""Turn raw documents into training sequences: clean, deduplicate, decontaminate, redact and encode.

Every stage takes a SparkSession, the output of the previous stage, and the input table directory. All but the last
preserve the input schema and update ``n_chars`` when ``text`` changes. The first stage drops null and empty texts;
later stages pass them through. Texts are never truncated. The second stage removes duplicate rows, and can keep a
row with a null ``doc_id`` only if none of its near duplicates has an ID. Other columns pass through regardless of
their names or null values, except that the last stage overwrites any that share a name with its output columns.
Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.llm.arrays import use_small_batches
from daypart.llm.decontamination import find_leaks
from daypart.llm.quality import clean_lines
from daypart.llm.queries import PIECE_MODEL
from daypart.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from daypart.llm.sentence_pieces import PieceCodec
from daypart.llm.simhash import drop_near_duplicates
from daypart.session import stored
from daypart.sources.inputs import InputTables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    use_small_batches(spark)
    return _unpack_rows(
        clean_lines(_pack_rows(docs)).filter("kept"), F.col("clean_text")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = find_leaks(_pack_rows(docs), InputTables(spark, sf_dir)["benchmark"])
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    model = RandomnessModel.train(build_training_samples(docs))
    return _unpack_rows(scan_secrets(_pack_rows(docs), model), F.col("redacted_text"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's sampled ``piece_ids``, their count, and whether they decode back to its text."""
    use_small_batches(spark)
    return (
        PieceCodec(spark, PIECE_MODEL)
        .encode(docs)
        .withColumn("n_pieces", F.array_size("piece_ids").cast("long"))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = InputTables(spark, sf_dir).spread("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unpack_rows(packed_df: DataFrame, text: Column) -> DataFrame:
    row = F.col("row").withField("text", text)
    if "n_chars" in (row_schema := packed_df.schema["row"].dataType).names:
        n_chars = F.when(
            text.eqNullSafe(F.col("text")), F.col("row.n_chars")
        ).otherwise(F.length(text))
        row = row.withField("n_chars", n_chars.cast(row_schema["n_chars"].dataType))
    return packed_df.select(row.alias("row")).select("row.*")
