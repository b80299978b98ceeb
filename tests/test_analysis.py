import pytest

from shopflow.plans import analysis, analysis_sql
from tests.compare import assert_same, duck_connection

CASES = [
    ("table_overview", analysis_sql.TABLE_OVERVIEW_SQL),
    ("column_profile", analysis_sql.COLUMN_PROFILE_SQL),
    ("period_coverage", analysis_sql.PERIOD_COVERAGE_SQL),
    ("product_coverage", analysis_sql.PRODUCT_COVERAGE_SQL),
    ("null_zero_profile", analysis_sql.NULL_ZERO_PROFILE_SQL),
    ("monthly_trend", analysis_sql.MONTHLY_TREND_SQL),
    ("category_trend", analysis_sql.CATEGORY_TREND_SQL),
    ("product_totals", analysis_sql.PRODUCT_TOTALS_SQL),
    ("top_product_trend", analysis_sql.TOP_PRODUCT_TREND_SQL),
    ("sales_correlation", analysis_sql.SALES_CORRELATION_SQL),
    ("seasonality", analysis_sql.SEASONALITY_SQL),
    ("customer_totals", analysis_sql.CUSTOMER_TOTALS_SQL),
    ("country_sales", analysis_sql.COUNTRY_SALES_SQL),
    ("ml_training_set", analysis_sql.ML_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql):
    con = duck_connection(root)
    assert_same(getattr(analysis, name)(spark, root), con, sql)


def test_correlation_handles_constant_and_short_columns(spark):
    from shopflow.operators.profile import correlation_matrix
    df = spark.createDataFrame([(1.0, 5, None), (2.0, 5, 3), (4.0, 5, None)],
                               "total_sales double, total_quantity int, order_count int")
    rows = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df).collect()}
    assert rows[("total_sales", "total_sales")] == pytest.approx(1.0)
    assert rows[("total_sales", "total_quantity")] is None
    assert rows[("order_count", "order_count")] is None
    assert rows[("total_sales", "order_count")] is None
