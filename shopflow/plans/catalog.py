"""Catalog jobs: make sure the layered catalog holds the load date (running
the daily load when it does not), then check, describe, tag, search and
trace its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators import metadata as md
from shopflow.plans.pipeline import ensure_loaded
from shopflow.sources import catalog_metadata as cm
from shopflow.sources.store import LAYERS, LayerStore

CATALOG = "shop"


# The lineage that the design asks for; categories may reach their mart through silver.
EXPECTED_LINEAGE = [
    ("bronze.customers", "silver.customers"),
    ("bronze.orders", "silver.orders"),
    ("bronze.order_details", "silver.order_details"),
    ("bronze.products", "silver.products"),
    ("silver.order_details", "gold.sales_by_product"),
    ("silver.products", "gold.sales_by_product"),
    ("silver.orders", "gold.sales_by_product"),
    ("silver.order_details", "gold.sales_by_customer"),
    ("silver.customers", "gold.sales_by_customer"),
    ("silver.orders", "gold.sales_by_customer"),
    ("silver.order_details", "gold.sales_by_category"),
    ("silver.products", "gold.sales_by_category"),
    ("silver.orders", "gold.sales_by_category"),
    ("silver.order_details", "gold.order_summary"),
    ("silver.orders", "gold.order_summary"),
    ("bronze.categories", "gold.sales_by_category"),
]


def _catalog(spark: SparkSession, root: str, load_date: str, db_prefix: str) -> LayerStore:
    """The layered catalog as it stands; only one without any table is loaded first."""
    store = LayerStore(spark, db_prefix=db_prefix)
    if not any(store.tables(layer) for layer in LAYERS):
        ensure_loaded(spark, root, load_date, store)
    return store


def _databases(store: LayerStore) -> dict[str, str]:
    return {layer: store.database(layer) for layer in LAYERS}


def annotate(spark: SparkSession, store: LayerStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Comment every layered table and write the tag registries to ops.

    Returns (tables, table_tags, column_tags) registries.
    """
    tables, ttags, ctags = [], [], []
    for layer in LAYERS:
        for name in store.tables(layer):
            comment = cm.TABLE_COMMENTS.get((layer, name), cm.LAYER_DESCRIPTIONS[layer])
            quoted = comment.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {store.qualified(layer, name)} "
                      f"SET TBLPROPERTIES ('comment' = '{quoted}')")
            tables.append((CATALOG, layer, name, comment))
            ttags += [(CATALOG, layer, name, k, v) for k, v in cm.table_tags(layer, name).items()]
            for col, kind in cm.PII_COLUMNS.get((layer, name), {}).items():
                spark.sql(f"ALTER TABLE {store.qualified(layer, name)} ALTER COLUMN `{col}` "
                          f"COMMENT 'personal data: {kind}'")
                ctags += [(CATALOG, layer, name, col, "pii", "true"),
                          (CATALOG, layer, name, col, "pii_type", kind)]
    t = spark.createDataFrame(tables, "table_catalog string, table_schema string, "
                                      "table_name string, comment string")
    tt = spark.createDataFrame(ttags, "catalog_name string, schema_name string, table_name string, "
                                      "tag_name string, tag_value string")
    ct = spark.createDataFrame(ctags, "catalog_name string, schema_name string, table_name string, "
                                      "column_name string, tag_name string, tag_value string")
    return (store.write_snapshot(t, "ops", "table_registry", describes_load=True),
            store.write_snapshot(tt, "ops", "table_tags", describes_load=True),
            store.write_snapshot(ct, "ops", "column_tags", describes_load=True))


def missing_tables(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                   db_prefix: str = "") -> DataFrame:
    """OK or MISSING for each of the 25 expected layered tables, as the catalog stands."""
    store = _catalog(spark, root, load_date, db_prefix)
    expected = spark.createDataFrame(md.EXPECTED_TABLES, "table_schema string, table_name string")
    return md.missing_tables(expected, md.catalog_tables(spark, _databases(store)))


def metadata_snapshot(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                      db_prefix: str = "") -> DataFrame:
    """Table and column comments of every layered table as users left them, saved to ops."""
    store = _catalog(spark, root, load_date, db_prefix)
    snap = md.metadata_snapshot(spark, _databases(store))
    store.write_snapshot(snap, "ops", "metadata_snapshot", describes_load=True)
    return snap


def catalog_tagging_search(spark: SparkSession, root: str,
                           load_date: str = DEFAULT_LOAD_DATE, db_prefix: str = "") -> DataFrame:
    """Tag the catalog, then run the standard searches.

    Output: one row per hit: search, kind (table or column), schema, table,
    column (null for tables). Tags cover every table of the catalog's
    layered schemas as they stand.
    """
    store = ensure_loaded(spark, root, load_date, LayerStore(spark, db_prefix=db_prefix))
    tables, ttags, ctags = annotate(spark, store)

    def hits(search: str, df: DataFrame, kind: str) -> DataFrame:
        col = F.col("column_name") if "column_name" in df.columns else F.lit(None).cast("string")
        schema = F.col("schema_name") if "schema_name" in df.columns else F.col("table_schema")
        return df.select(F.lit(search).alias("search"), F.lit(kind).alias("kind"),
                         schema.alias("schema_name"), "table_name", col.alias("column_name"))

    results = [
        hits("domain=sales", md.find_by_tag(ttags, "domain", "sales"), "table"),
        hits("pii=true", md.find_by_tag(ttags, "pii", "true"), "table"),
        hits("pii=true", md.find_by_tag(ctags, "pii", "true"), "column"),
        hits("data_type=aggregate", md.find_by_tag(ttags, "data_type", "aggregate"), "table"),
        hits("comment~sales", md.find_by_keyword(tables, "sales"), "table"),
        hits("layer=gold&domain=sales",
             md.find_by_tags(ttags, {"layer": "gold", "domain": "sales"}), "table"),
    ]
    return reduce(DataFrame.unionByName, results).orderBy("search", "schema_name", "table_name",
                                                         F.asc_nulls_first("column_name"))


def lineage_verification(spark: SparkSession, root: str,
                         load_date: str = DEFAULT_LOAD_DATE, db_prefix: str = "") -> DataFrame:
    """Mark each expected table-to-table edge PASS or MISS by what the last writes really read."""
    store = ensure_loaded(spark, root, load_date, LayerStore(spark, db_prefix=db_prefix))
    recorded = store.read("ops", "table_lineage")
    last = recorded.groupBy("target_table").agg(F.max("event_time").alias("event_time"))
    edges = md.all_edges(recorded.join(last, ["target_table", "event_time"], "left_semi"))
    return md.verify_lineage(spark.createDataFrame(EXPECTED_LINEAGE, "source string, target string"), edges)
