from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm.frames import stored


def test_stages_keep_clean_documents(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small_root))
        assert kept.schema.names == documents.schema.names
        assert kept.count() >= 0.6 * docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, small_root).where("n_tokens > 0").count() > 100


def test_documents_between_stages_are_closely_compressed(spark, small_root):
    docs, _ = corpus_pipeline.numbered(spark.read.parquet(f"{small_root}/documents.parquet"))
    assert all(".zstd." in file for file in docs.inputFiles())


def test_rows_without_id_and_repeated_rows(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    nameless = documents.withColumn("doc_id", F.lit(None).cast(documents.schema["doc_id"].dataType))
    docs = stored(documents.union(documents).union(nameless))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_leaked):
        kept = stored(stage(spark, docs, small_root))
        assert kept.where("doc_id is null").count() * 3 == kept.count() < docs.count()
    # A made-up credential.
    secret = "token = 9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
    marked = nameless.limit(3).withColumn("text", F.lit(secret))
    clean = corpus_pipeline.redact_secrets(spark, marked, small_root)
    assert [r.text for r in clean.collect()] == ["token = <secret>"] * 3
    once = stored(corpus_pipeline.keep_one_of_each_group(spark, docs, small_root))
    alone = corpus_pipeline.keep_one_of_each_group(spark, documents, small_root)
    assert sorted(r.doc_id for r in once.collect()) == sorted(r.doc_id for r in alone.collect())


def test_odd_rows_pass_every_stage(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", None, None, 0), (None, "word " * 60_000, None, None, 0)],
                                documents.schema)
    # Names that a stage could want for itself.
    docs = documents.limit(20).union(odd).withColumn("row", F.lit("kept")).withColumn("_id", F.lit(1)).withColumn("at", F.lit(2))
    for rows in (docs, docs.limit(0)):
        left = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stored(stage(spark, left, small_root))
            assert left.columns == docs.columns
        ends = {r.doc_id: r for r in corpus_pipeline.encode(spark, left, small_root).collect()}
        if rows is docs:
            assert ends[-1].n_tokens == ends[-2].n_tokens == 0 < ends[None].n_tokens
            assert {r.row for r in ends.values()} == {"kept"}
        else:
            assert not ends
