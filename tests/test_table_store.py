"""The layered table store with a few made-up rows."""

import uuid

import pytest
from pyspark.sql import functions as F

from shopflow.operators import business
from shopflow.sources.store import LayerStore


def test_versions_empty_partitions_and_comments(spark):
    store = LayerStore(spark, db_prefix=f"t{uuid.uuid4().hex[:8]}_")
    first = store.write_snapshot(spark.range(3), "gold", "numbers")
    spark.sql(f"ALTER TABLE {store.qualified('gold', 'numbers')} SET TBLPROPERTIES ('comment' = 'kept')")
    second = store.write_snapshot(spark.range(5), "gold", "numbers")
    assert (first.count(), second.count(), store.read("gold", "numbers").count()) == (3, 5, 5)
    assert spark.catalog.getTable(f"{store.database('gold')}.numbers").description == "kept"

    def ids(day):
        return sorted(r.id for r in store.read("bronze", "days").where(f"day = '{day}'").collect())

    for day, numbers in (("a", [1]), ("b", [2, 3])):
        rows = spark.createDataFrame([(i, day) for i in numbers], "id int, day string")
        store.write_partition(rows, "bronze", "days", "day", day)
    assert store.write_counted(rows.limit(0), "bronze", "days", ("day", "b")).rows == 0
    assert (ids("a"), ids("b")) == ([1], [])
    assert store.write_counted(rows.limit(0), "bronze", "none", ("day", "a")).table.count() == 0


def test_a_failed_write_leaves_the_old_rows(spark, tmp_path):
    name = f"t{uuid.uuid4().hex[:8]}_"
    store = LayerStore(spark, str(tmp_path), db_prefix=name)
    good = spark.range(100).toDF("id")
    broken = good.repartition(4).withColumn("id", F.when(F.col("id") < 90, F.col("id"))
                                               .otherwise(F.raise_error(F.lit("made-up fault")).cast("bigint")))
    store.write_partition(good, "bronze", "days", "day", "2026-01-01")
    store.write_snapshot(good, "gold", "numbers")
    for write in (lambda: store.write_partition(broken, "bronze", "days", "day", "2026-01-01"),
                  lambda: store.write_snapshot(broken, "gold", "numbers")):
        with pytest.raises(Exception, match="made-up fault"):
            write()
    assert store.read("bronze", "days").count() == store.read("gold", "numbers").count() == 100
    # A new session finds the complete version of each partition again, not the broken one.
    spark.sql(f"DROP TABLE {store.qualified('bronze', 'days')}")
    store.write_partition(good.limit(7), "bronze", "days", "day", "2026-01-02")
    assert store.read("bronze", "days").count() == 107


def test_only_one_old_version_is_kept(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path), db_prefix=f"t{uuid.uuid4().hex[:8]}_")
    for count in range(1, 6):
        store.write_snapshot(spark.range(count), "gold", "numbers")
        assert store.read("gold", "numbers").count() == count
    assert len(list((tmp_path / "gold" / "numbers").iterdir())) == 2


def test_backslash_in_search(spark):
    products = spark.createDataFrame([(1, r"salt\pepper"), (2, "salt pepper")], "product_id int, product_name string")
    for column in business.PRODUCT_COLUMNS:
        if column not in products.columns:
            products = products.selectExpr("*", f"cast(1 as int) as {column}")
    categories = spark.createDataFrame([(1, "Spices")], "category_id int, category_name string")
    suppliers = spark.createDataFrame([(1, "Mill")], "supplier_id int, company_name string")
    for typed, ids in ((r"t\p", [1]), ("\\", [1]), ("t_p", [1, 2])):
        found = business.search_products(products, categories, suppliers, search=typed)
        assert sorted(r.product_id for r in found.collect()) == ids


def test_tables_are_stored_closely_compressed(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path), db_prefix=f"t{uuid.uuid4().hex[:8]}_")
    kept = [store.write_snapshot(spark.range(3), "gold", "numbers"), store.append(spark.range(3), "ops", "numbers")]
    assert all(".zstd." in file for table in kept for file in table.inputFiles())
