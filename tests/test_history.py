import datetime as dt

from shopflow.operators.history import record_versions
from shopflow.plans.history import record_history
from shopflow.sources.schemas import PRIMARY_KEYS, SOURCE_TABLES
from shopflow.sources.store import LayerStore


def test_versions_start_where_values_change(spark):
    early, late = dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1, 2)
    # Made-up shippers: a correction on one day, a day without the record, and a return to older values.
    rows = [(1, "A", None, "r1", "2026-01-01", early, "s"), (1, "B", None, "r2", "2026-01-01", late, "s"),
            (1, "B", None, "r3", "2026-01-02", early, "s"), (1, "B", None, "r3", "2026-01-02", early, "s"),
            (1, "b", "1", "r4", "2026-01-04", early, "s"), (1, "B", None, "r5", "2026-01-05", early, "s"),
            (2, "C", None, "r5", "2026-01-05", early, "s")]
    df = spark.createDataFrame(rows, "shipper_id long, company_name string, phone string, _run_id string, "
                                     "_load_date string, _ingest_ts timestamp, _source_system string")
    got = record_versions(df, "shippers").orderBy("shipper_id", "version")
    assert [tuple(r) for r in got.select("shipper_id", "version", "company_name", "valid_from", "valid_to",
                                         "changed_columns").collect()] == [
        (1, 1, "B", "2026-01-01", "2026-01-04", []),
        (1, 2, "b", "2026-01-04", "2026-01-05", ["company_name", "phone"]),
        (1, 3, "B", "2026-01-05", None, ["company_name", "phone"]), (2, 1, "C", "2026-01-05", None, [])]
    assert record_versions(df.limit(0), "shippers").count() == 0


def test_every_landed_record_has_a_history(spark, small_root, tmp_path):
    store = LayerStore(spark, str(tmp_path / "wh"), db_prefix="history_test_")
    found = record_history(spark, small_root, store).where("version = 1").groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in found} == {
        t: spark.read.parquet(f"{small_root}/bronze_{t}.parquet").select(*PRIMARY_KEYS[t]).distinct().count()
        for t in SOURCE_TABLES}
