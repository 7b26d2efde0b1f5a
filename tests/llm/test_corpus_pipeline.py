"""The stages one after the other over small tables."""

import corpus_pipeline


def test_each_stage_keeps_the_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base))
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.packing(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_and_empty_documents(spark, data_root):
    base = f"{data_root}/odd"
    assert corpus_pipeline.run(spark, base).count() > 0
    none = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, base).count() == 0
