"""Every job with reference SQL, run on the small tables with nulls, repeated
rows and repeated keys."""

import os

import pytest

from shopflow.plans import (analysis, analysis_sql, quality, quality_sql, sales, sales_sql, store,
                            store_sql)
from tests.compare import assert_same, duck_connection

PAIRS = []
for jobs, sqls in [(sales, sales_sql), (store, store_sql), (analysis, analysis_sql),
                   (quality, quality_sql)]:
    for attr in dir(sqls):
        if attr.endswith("_SQL") and hasattr(jobs, attr[:-4].lower()):
            PAIRS.append((attr[:-4].lower(), getattr(jobs, attr[:-4].lower()), getattr(sqls, attr)))


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_odd_rows_match_reference_sql(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck_connection(odd_root), sql)
