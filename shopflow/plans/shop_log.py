"""Jobs that keep the shop's tables up to date from its request log.

The tables stand in a store and go on from where the last call left them. Each
call adds one batch: new orders, lines and outcomes as a partition of their own,
products and employees in the one of two slots that isn't in use. The outcomes
are written last, and only their batches count, so a stopped call leaves the
shop as it was and its retry replaces what it had written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators.shop_log import Shop, apply_requests
from shopflow.plans.inputs import LoadInputs
from shopflow.session import stable_dir, written
from shopflow.sources.schemas import schema_of
from shopflow.sources.store import LayerStore
from shopflow.sources.tables import read_table, table_path

LAYER = "shop"
OUTCOME = ["seq", "request_type", "applied", "record_id", "stock_after"]
ADDED, REPLACED = ("orders", "order_details"), ("products", "employees")


def _store(spark: SparkSession, root: str, load_date: str, purpose: str) -> LayerStore:
    return LayerStore(spark, db_prefix=f"{purpose}_{hashlib.sha1(f'{root}|{load_date}'.encode()).hexdigest()[:8]}_")


def _last_batch(store: LayerStore) -> int:
    """The number of the last complete batch, or -1."""
    if not store.reopen(LAYER, "requests", "batch"):
        return -1
    last = store.read(LAYER, "requests").agg(F.max(F.col("batch").cast("int"))).first()[0]
    return -1 if last is None else last


def _batches(store: LayerStore, name: str, last: int) -> DataFrame:
    """Rows of all complete batches."""
    store.reopen(LAYER, name, "batch")
    return store.read(LAYER, name).where(F.col("batch").cast("int") <= last).drop("batch")


def shop_tables(store: LayerStore, inputs: LoadInputs) -> Shop:
    """The shop's tables as the last complete batch left them; at first the current rows of the load."""
    last = _last_batch(store)
    if last < 0:
        return Shop(*[inputs.current(t) for t in Shop._fields])
    for name in REPLACED:
        store.reopen(LAYER, name, "slot")
    slots = {n: store.read(LAYER, n).where(F.col("slot") == str(last % 2)).drop("slot") for n in REPLACED}
    return Shop(**slots, **{n: _batches(store, n, last) for n in ADDED})


def continue_log(store: LayerStore, inputs: LoadInputs, log: DataFrame) -> int:
    """Apply the requests of ``log`` that come after those applied before; return the last batch."""
    last = _last_batch(store)
    log = log.where(~F.col("request_type").startswith("cart_"))
    if last >= 0:
        done = _batches(store, "requests", last).agg(F.max("seq")).first()[0]
        log = log.where(F.col("seq") > done)
    if log.isEmpty():
        return last
    batch, shop = last + 1, shop_tables(store, inputs)
    made = apply_requests(shop, inputs.current("customers", "customer_id"), log)
    outcomes = written(made.outcomes.select(*OUTCOME), "request-outcomes")
    for name in ADDED:
        new = getattr(made.shop, name)
        rows = new if batch else getattr(shop, name).unionByName(new)
        store.write_partition(rows, LAYER, name, "batch", str(batch))
    for name in REPLACED:
        store.write_partition(getattr(made.shop, name), LAYER, name, "slot", str(batch % 2))
    store.write_partition(made.alerts, LAYER, "stock_alerts", "batch", str(batch))
    refused = log.join(outcomes.where("NOT applied").select("seq"), "seq", "left_semi")
    store.write_partition(refused, LAYER, "requests_refused", "batch", str(batch))
    store.write_partition(outcomes, LAYER, "requests", "batch", str(batch))
    return batch


def replay_requests(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                    store: LayerStore | None = None) -> DataFrame:
    """What became of each write request of the shop, applied in order to its standing tables.

    Requests up to the last one applied before are not applied again.
    """
    store = store or _store(spark, root, load_date, "log")
    log = read_table(spark, root, "app_requests")
    last = continue_log(store, LoadInputs(spark, root, load_date), log)
    if last < 0:
        return spark.createDataFrame([], "seq bigint, request_type string, applied boolean, record_id bigint, "
                                         "stock_after int")
    return _batches(store, "requests", last).join(log.select("seq"), "seq", "left_semi").select(*OUTCOME)


def stream_stock_alerts(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                        store: LayerStore | None = None, file_glob: str = "app_requests.parquet",
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Falls of a product's stock to its reorder level, watched on the stream of requests.

    Files of requests are taken in the order of their arrival. Stock and
    alerts are kept with each batch, so a stop neither loses nor repeats one.
    """
    store = store or _store(spark, root, load_date, "watch")
    inputs = LoadInputs(spark, root, load_date)

    def watch(requests: DataFrame, _: int) -> None:
        continue_log(store, inputs, requests)

    progress = stable_dir(spark, "stock-alerts", f"{store.root}|{table_path(root, 'app_requests')}")
    requests = spark.readStream.schema(schema_of("app_requests")).option("pathGlobFilter", file_glob) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(root)
    requests.writeStream.foreachBatch(watch).option("checkpointLocation", progress) \
        .trigger(availableNow=True).start().awaitTermination()
    last = _last_batch(store)
    if last < 0:
        return spark.createDataFrame([], "seq bigint, product_id bigint, stock_before int, stock_after int, "
                                         "reorder_level int")
    return _batches(store, "stock_alerts", last)
