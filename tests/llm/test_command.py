from daypart.llm.__main__ import main


def test_cli_runs_operator(spark, corpus_dir, corpus_texts, tmp_path):
    main(["benchmark_leaks", corpus_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(corpus_texts)
