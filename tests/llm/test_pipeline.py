import os

import corpus_pipeline

from pyspark.sql import functions as F

from .rows import documents, odd_documents, prose


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    # The credential is made up for the test.
    benchmark = prose(70, 20)
    texts = [prose(1, 80), prose(1, 80), f"{prose(2, 40)} {benchmark}", f"{prose(3, 60)} token = abcdefgh12 end", "short", None]
    folder = os.path.join(tmp_path, "tables")
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == {0, 3}
    assert rows[3].text == f"{prose(3, 60)} [assign] end" and rows[3].n_chars == len(rows[3].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 3}
    clashing = {name: F.lit(name) for name in ("content", "removed", "row", "items", "n_hit", "secrets", "fingerprint", "name", "kept")}
    named = docs.withColumns(clashing)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, named = named.columns, stage(spark, named, folder)
        assert named.columns == columns
    assert {tuple(r) for r in named.select(*clashing).collect()} == {tuple(clashing)}
    for odd in (odd_documents(spark), odd_documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            odd = stage(spark, odd, folder)
        odd.collect()
