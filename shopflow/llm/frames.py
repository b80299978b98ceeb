"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from shopflow.session import work_dir

#: A side of a join is broadcast only when it was counted and holds at most so many rows.
BROADCAST_ROWS = 200_000


#: Rows of a batch that are worked on at once.
SLICE_ROWS = 4_000


def release_memory() -> None:
    """Give freed memory back, since Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and return a scan of it.

    Later steps restart from the files, so a lost executor costs only the
    tasks that it was running. ``compression`` is Spark's default if none is named.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    Beyond that the hint is left out and the join shuffles; the rows of the
    join are the same. ``df`` should be cheap to count, such as a stored table.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def add_columns(df: DataFrame, inputs: list[str], outputs: str,
                fn: Callable[[pa.RecordBatch], list[pa.Array]],
                drop: tuple[str, ...] = (), rows: int = SLICE_ROWS) -> DataFrame:
    """Append columns that ``fn`` computes from the ``inputs`` of up to ``rows`` rows at a time.

    ``outputs`` is a DDL list of the new columns. A column of the same name is
    replaced; columns in ``drop`` are left out; all others pass unchanged.
    """
    new = _parse_datatype_string(outputs)
    kept = [f for f in df.schema.fields if f.name not in {*new.names, *drop}]
    # The inputs travel under names of their own, so no other column can clash with them.
    frame = df.select(*[F.col(f"`{f.name}`").alias(f"k{i}") for i, f in enumerate(kept)],
                      *[F.col(f"`{c}`").alias(f"in{i}") for i, c in enumerate(inputs)])
    inner = StructType([type(f)(f"k{i}", f.dataType, True) for i, f in enumerate(kept)] + new.fields)
    names, n_kept = inner.names, len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                columns = batch.slice(at, rows).columns
                made = fn(pa.RecordBatch.from_arrays(columns[n_kept:], names=inputs))
                yield pa.RecordBatch.from_arrays(columns[:n_kept] + made, names=names)
                del columns, made
                release_memory()

    return frame.mapInArrow(run, inner).toDF(*[f.name for f in kept], *new.names)
