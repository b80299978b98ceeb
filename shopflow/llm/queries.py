"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, chat, decontaminate, jaccard, near_vectors, pseudo_likelihood, repair
from shopflow.llm import shards, toxicity, url_rules
from shopflow.llm.frames import add_columns, stored, table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    url_rules.Rule("allow", "org"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The multilingual vocabulary from ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    words = vocabulary()
    documents = table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, words, drop=("text",))
    counted = encoded.select("doc_id", bpe.n_tokens().alias("n_tokens"),
                             F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(counted, words, drop=("token_ids",)).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, root: str, count: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shards.assign(documents, shards.fleet(count), "doc_id")
    grown = shards.assign(placed, shards.fleet(count + 1), "doc_id", "grown_shard")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.number_slots(grown, "shard", "doc_id", buckets).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the formatted text."""
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for output, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            read = chat.read_tagged(output)
            loss = "".join(chat.unescape(output[s["begin"]:s["end"]]) for s in spans)
            said = "".join(f"{role}\n{text}\n" for role, text in read)
            rows.append((len(read), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(output)))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]

    return add_columns(chat.format_conversations(turns).select("conv_id", "formatted", "loss_spans"),
                       ["formatted", "loss_spans"], "n_turns bigint, turns_sha256 string, "
                       "loss_chars bigint, loss_sha256 string, formatted_chars bigint",
                       run, drop=("formatted", "loss_spans"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired turns for each ``conv_id`` in ``conversations``.

    A conversation that has no turns left in ``turns`` has zeros and an empty audit.
    """
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    repaired = repair.repair_conversations(turns).select(
        F.col("conv_id").alias("id"), *counts, "audit", F.sha2(F.array_join(said, "\n"), 256).alias("digest"))
    return conversations.select("conv_id").distinct() \
        .join(repaired, F.col("conv_id").eqNullSafe(F.col("id")), "left") \
        .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                F.coalesce("audit", F.lit("")).alias("audit"),
                F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def text_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-copy component of every document."""
    return jaccard.components(table(spark, root, "documents").select("doc_id", "text"))


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates and component of every embedding."""
    return near_vectors.near_duplicates(table(spark, root, "embeddings").select("vec_id", "embedding"))


#: Texts scored at least so high count as toxic.
TOXIC_FROM = 0.3


def held_out():
    """Whether a document's label is kept for testing: a quarter, by the checksum of its id; never without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_texts(documents, labels).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return decontaminate.find_leaks(documents, table(spark, root, "benchmark"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    words = vocabulary()
    tokens = stored(pseudo_likelihood.tokenize(table(spark, root, "documents").select("doc_id", "text"), words))
    return pseudo_likelihood.score(tokens, pseudo_likelihood.fit(tokens, words.size))
