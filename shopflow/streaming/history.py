"""The spans a stream has read so far, kept by trace bucket and micro-batch.

A span can arrive at any time after the rest of its trace. So each batch is
stored under its id, and the traces it touches are worked out again from all
of their spans. These lie in the few buckets that the batch touches, however
long the history is. A retried batch replaces its own files, which is why stops
and batch sizes leave the result as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_span_time
from shopflow.sources.schemas import schema_of
from shopflow.sources.tables import table_path

COLUMNS = ["trace_id", "seq", "ts", "kind", "node", "method", "page", "tables", "dur_ms", "status"]

#: Folders that traces are dealt into. A history keeps the number it was begun with.
BUCKETS = 64


def _status(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)


def source_key(spark: SparkSession, root: str) -> str:
    """What identifies the span table as a source: a folder can grow, a single file is replaced."""
    path = table_path(root, "spans")
    status = _status(spark, path)
    return path if status.isDirectory() else f"{path}|{status.getLen()}|{status.getModificationTime()}"


def span_stream(spark: SparkSession, root: str, file_glob: str = "spans.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Span files of ``root`` matching ``file_glob``, or those in the folder of that name, as a stream."""
    reader = spark.readStream.schema(schema_of("spans"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" not in file_glob and _status(spark, f"{root}/{file_glob}").isDirectory():
        return reader.parquet(f"{root}/{file_glob}")
    return reader.option("pathGlobFilter", file_glob).parquet(root)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store rows under their batch id, in place of an earlier try of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def touched_traces(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store a batch and return all spans so far, with ``batch_id``, of the traces in it.

    Spans without a readable time are left out.
    """
    bucket = F.pmod(F.xxhash64("trace_id"), F.lit(BUCKETS)).cast("int")
    rows = batch.where(parse_span_time("ts").isNotNull()).select(*COLUMNS, bucket.alias("bucket"),
                                                                 F.lit(batch_id).cast("bigint").alias("batch_id"))
    rows.repartition("bucket").sortWithinPartitions("bucket", "trace_id").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(path)
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]  # at most BUCKETS rows
    seen = batch.sparkSession.read.schema(rows.schema).parquet(path) \
        .where(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id)).drop("bucket")
    return seen.join(seen.where(F.col("batch_id") == batch_id).select("trace_id").distinct(), "trace_id", "left_semi")
