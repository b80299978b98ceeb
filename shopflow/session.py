"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed
    # join partitions, and switch to broadcast joins when a side turns out
    # small after filtering.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after coalescing, and of a scan
    # split: large enough for few tasks, small enough to stay in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Span times are local wall-clock text; keep them zone-free in arithmetic.
    "spark.sql.session.timeZone": "UTC",
    # Replace only the partitions a job writes (bronze load dates, span days).
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "shopflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, set ``shuffle_partitions`` to about the largest shuffle's
    bytes divided by 256 MB (AQE coalesces it down for small stages) and
    name a shared ``spark.checkpoint.dir`` in ``extra``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Landed rows compress so well that a task's memory can be ninety times the bytes it reads.
SMALL_PARTITIONS = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}
MOST_PARTITIONS = 1000


def finely_divided(spark: SparkSession) -> SparkSession:
    """A session with the same settings and catalog in which a task gets few rows, however large the tables are.

    Shuffles are cut into many partitions, which Spark joins again up to a few megabytes.
    """
    fine = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            fine.conf.set(key, value)
    for key, value in SMALL_PARTITIONS.items():
        fine.conf.set(key, value)
    fine.conf.set("spark.sql.shuffle.partitions", max(MOST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return fine


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, layered tables and stream state.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, registered as its
    checkpoint directory so later calls agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="shopflow-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the work folder for one run of a job; the first write makes it."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/{purpose}/{uuid.uuid4().hex}"


def write_files(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet files, compressed more closely than by default, as most are kept longer than a job runs."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def written(df: DataFrame, purpose: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` stored once under the work folder, for jobs that read it several times, by default in its own session."""
    spark = reader or df.sparkSession
    path = f"{run_dir(spark, purpose)}/rows"
    write_files(df, path)
    return spark.read.schema(df.schema).parquet(path)


def stable_dir(spark: SparkSession, purpose: str, key: str = "") -> str:
    """The same folder under the work folder for every call with this key."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    suffix = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12] if key else "default"
    return f"{base}/{purpose}/{suffix}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))
