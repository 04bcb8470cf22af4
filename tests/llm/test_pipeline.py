import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, collect_sorted, generate_prose
from tests.support import to_multiset

BENCHMARK_ITEM = generate_prose(100, 30)


def write_inputs(data_dir, texts):
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    )
    pq.write_table(pa.table(columns, schema), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [
        generate_prose(0, 200),
        generate_prose(0, 200) + "\nHome | News | Contact",
        " | ".join(generate_prose(1, 200).split()),
        f"{generate_prose(2, 100)} {BENCHMARK_ITEM}",
        # A fake password.
        f"{generate_prose(3, 100)} Use password=hunter22 here.\nRead more",
        generate_prose(4, 10),
        None,
    ]
    rows = collect_sorted(corpus_pipeline.run(spark, write_inputs(tmp_path, texts)))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (0, texts[0]),
        (4, f"{generate_prose(3, 100)} Use password=[SECRET] here."),
    ]
    assert all(
        row["round_trip"] and row["n_chars"] == len(row["text"]) > row["n_pieces"] > 0
        for row in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).count() == 0


def test_stages_handle_edge_cases_and_preserve_columns_with_colliding_names(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path, [])
    extra_columns = {
        name: F.lit("mine")
        for name in ("kept", "row", "contaminated", "secrets", "firsts", "piece_ids")
    }
    rows = [
        *[(0, generate_prose(0, 80))] * 2,
        (1, None),
        (None, generate_prose(1, 80)),
        (2, generate_prose(2, 50_000)),
    ]
    docs = documents(spark, rows).withColumns(
        extra_columns | {"n_chars": F.lit(None).cast("long")}
    )
    expected = {
        "quality_rules": docs.filter("text IS NOT NULL"),
        "simhash_near_dedup": docs.distinct(),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        assert to_multiset(result) == to_multiset(expected.get(name, docs))
    encoded = corpus_pipeline.encode_pieces(spark, docs, data_dir)
    assert to_multiset(encoded.select("doc_id", "text", "round_trip")) == to_multiset(
        (*row, True) for row in rows
    )
