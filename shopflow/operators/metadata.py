"""Catalog metadata: table presence, comments, tags, search and lineage.

Catalog facts (table lists, comments) come from the session catalog's
metadata calls; they describe a handful of tables, never table data. Tags
live in long-form registry tables so that searches are plain filters,
joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPECTED_TABLES = (
    [("bronze", t) for t in ["categories", "customer_customer_demo", "customer_demographics",
                             "customers", "employee_territories", "employees", "order_details",
                             "orders", "products", "region", "shippers", "suppliers",
                             "territories", "us_states"]]
    + [("silver", t) for t in ["customers", "orders", "order_details", "products"]]
    + [("gold", t) for t in ["sales_by_product", "sales_by_customer", "sales_by_category",
                             "order_summary"]]
    + [("ops", t) for t in ["ingestion_log", "dq_results", "job_runs"]])


def catalog_tables(spark: SparkSession, databases: dict[str, str]) -> DataFrame:
    """(table_schema, table_name) of every table in the given databases.

    ``databases`` maps the schema name to report to the catalog database.
    """
    rows = []
    for schema, db in databases.items():
        if spark.catalog.databaseExists(db):
            rows += [(schema, t.name) for t in spark.catalog.listTables(db)]
    return spark.createDataFrame(rows, "table_schema string, table_name string")


def missing_tables(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """OK or MISSING per expected table; names compare case-insensitively."""
    have = actual.select(F.lower("table_schema").alias("_s"), F.lower("table_name").alias("_t"),
                         F.lit(True).alias("_ok")).distinct()
    return (expected.join(have, (F.lower(expected["table_schema"]) == have["_s"])
                          & (F.lower(expected["table_name"]) == have["_t"]), "left")
            .select("table_schema", "table_name",
                    F.when(F.col("_ok"), "OK").otherwise("MISSING").alias("status")))


def metadata_snapshot(spark: SparkSession, databases: dict[str, str]) -> DataFrame:
    """One row per column of every table: schema, table, column and comments."""
    rows = []
    for schema, db in databases.items():
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            table_comment = spark.catalog.getTable(f"{db}.{t.name}").description or ""
            for c in spark.catalog.listColumns(f"{db}.{t.name}"):
                rows.append((schema, t.name, c.name, table_comment, c.description or ""))
    return spark.createDataFrame(rows, "schema_name string, table_name string, "
                                       "column_name string, table_comment string, "
                                       "column_comment string")


def find_by_tag(tags: DataFrame, name: str, value: str) -> DataFrame:
    return tags.filter((F.col("tag_name") == name) & (F.col("tag_value") == value))


def find_by_tags(table_tags: DataFrame, required: dict[str, str]) -> DataFrame:
    """Tables carrying every one of the required tag values."""
    cond = None
    for k, v in required.items():
        c = (F.col("tag_name") == k) & (F.col("tag_value") == v)
        cond = c if cond is None else cond | c
    keys = ["catalog_name", "schema_name", "table_name"]
    return (table_tags.filter(cond).groupBy(*keys)
            .agg(F.countDistinct("tag_name").alias("_n"))
            .filter(F.col("_n") == len(required)).select(*keys))


def find_by_keyword(tables: DataFrame, word: str) -> DataFrame:
    """Tables whose comment contains ``word`` (case-sensitive)."""
    return tables.filter(F.col("comment").contains(word))


def all_edges(recorded: DataFrame) -> DataFrame:
    """Direct and indirect edges from the recorded reads of each table's write.

    ``recorded`` has source_table, target_table and event_time. An indirect edge
    leads through other tables; it carries the time at which the target was written.
    There are as many rounds as the longest way has tables.
    """
    direct = recorded.groupBy("source_table", "target_table").agg(F.max("event_time").alias("event_time"))
    edges, found = direct.withColumn("direct", F.lit(True)), -1
    while (count := edges.count()) > found:
        found = count
        further = direct.select("source_table", F.col("target_table").alias("middle")) \
            .join(edges.select(F.col("source_table").alias("middle"), "target_table", "event_time"), "middle") \
            .select("source_table", "target_table", "event_time", F.lit(False).alias("direct"))
        edges = edges.unionByName(further).groupBy("source_table", "target_table") \
            .agg(F.max("direct").alias("direct"), F.max("event_time").alias("event_time"))
    return edges.select("source_table", "target_table", "direct", "event_time")


def verify_lineage(expected: DataFrame, edges: DataFrame) -> DataFrame:
    """PASS or MISS for every expected (source, target) edge, with totals."""
    seen = edges.select(F.col("source_table").alias("source"), F.col("target_table").alias("target")).distinct().withColumn("_seen", F.lit(True))
    marked = (expected.join(seen, ["source", "target"], "left")
              .select("source", "target",
                      F.when(F.col("_seen"), "PASS").otherwise("MISS").alias("status")))
    totals = marked.agg(F.count(F.lit(1)).alias("expected_total"),
                        F.count_if(F.col("status") == "PASS").alias("passed_total"))
    # ``totals`` holds exactly one row.
    return marked.crossJoin(totals)
