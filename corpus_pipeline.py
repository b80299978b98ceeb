"""From raw documents to token ids: five stages, each stored before the next one reads it.

Toxic documents, further copies of near-equal ones and documents with benchmark
items are dropped, secrets are blotted out, and what remains is encoded. Columns
that a table has besides those of documents pass through every stage, whatever
their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, decontaminate, jaccard, queries, secret_scan, toxicity
from shopflow.llm.frames import small_side, stored, table, unused


#: Each stage keeps a copy of all texts, so they are compressed more closely than by default.
CODEC = "zstd"


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a number for each row, as ids can be missing or come twice, and its column."""
    row = unused(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), CODEC), row


def without(docs: DataFrame, rows: DataFrame, row: str) -> DataFrame:
    """Numbered documents except the ones in ``rows``, without their numbers."""
    return docs.join(small_side(stored(rows)), row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the labelled examples don't make out as toxic; those without text stay."""
    docs, row = numbered(docs)
    labels = table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_texts(docs, docs.select("doc_id", row).join(labels, "doc_id"), key=row)
    return without(docs, scores.where(F.col("score") >= queries.TOXIC_FROM).select(row), row)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document from each group of near copies: of those with an id, the lowest.

    Documents without words are no copies of each other, and repeated rows are.
    """
    docs, row = numbered(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = jaccard.components(docs.select(rank.alias("rank"), "text"), key="rank")
    further = groups.where(F.col("component_id")["row"] != F.col("rank")["row"])
    return without(docs, further.select(F.col("rank.row").alias(row)), row)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; those without text hold none."""
    docs, row = numbered(docs)
    return without(docs, decontaminate.find_leaks(docs, table(spark, root, "benchmark"), key=row).select(row), row)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret; a null text stays null."""
    rows, row = numbered(docs)
    clean = secret_scan.redact(rows, secret_scan.find_secrets(rows, secret_scan.train(spark), key=row), key=row)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in place of its text; none for a null or empty one."""
    return bpe.encode(docs, queries.vocabulary(), drop=("text",)).withColumn("n_tokens", bpe.n_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_leaked),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, applied to the documents of a data folder."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), CODEC)
    return STAGES[-1][1](spark, docs, root)
