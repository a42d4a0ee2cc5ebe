from __future__ import annotations

import corpus_pipeline
from postlens.llm.runs import Saved


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    words = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a")), (1, words("a")), (2, words("a") + " more"), (None, words("b")), (None, words("b")), (None, words("leaked")),
            (3, words("c")), (4, words("d")), (4, words("d") + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, words("leaked", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    label = lambda folder, toxic: spark.createDataFrame([(i, toxic) for i in range(1, 5)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    label(tmp_path, 0)
    saved, left = Saved(spark, "pipeline-test"), docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = saved(stage(spark, left, str(tmp_path)), name.replace(" ", "-"))
    got = [(r.doc_id, r.text.split()[0]) for r in left.collect()]
    assert sorted(got, key=str) == [(1, "a0"), (3, "c0"), (4, "d0"), (None, "b0")]

    sequences = corpus_pipeline.pack_sequences(spark, left, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in sequences), key=str) == [1, 3, 4, None] and len({r.sequence_id for r in sequences}) == 1

    label(tmp_path / "all-toxic", 1)  # then every text with words counts as toxic
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path / "all-toxic")).count() == 0


def test_clashing_columns_long_texts_and_no_rows(spark, tmp_path):
    clashing = "score string, predicted int, held_out string, row_key long, removed int, name string"
    docs = spark.createDataFrame(
        [(1, "tree " * 80_000, "a", 1, "b", 7, 2, "c"), (2, "a short text", "a", 1, "b", 7, 2, "c"), (3, None, None, None, None, None, None, None)],
        f"doc_id long, text string, {clashing}",
    )
    spark.createDataFrame([(1, "words of no document at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows, ids in ((docs, {1, 2, 3}), (docs.where("false"), set())):
        saved, left = Saved(spark, "pipeline-test"), rows
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            columns, left = left.columns, saved(stage(spark, left, str(tmp_path)), f"{i}")
            assert i in (0, 4) or left.columns == columns
            assert {r.doc_id for r in left.select("doc_id").collect()} == ids
        assert columns[: len(docs.columns)] == docs.columns
