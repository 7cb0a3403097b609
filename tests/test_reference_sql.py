"""Every sales query against its reference SQL run by DuckDB on the same tables."""

import os

import pytest

from compare import diff
from orderstar.plans import jobs
from orderstar.plans import sales_sql as Q

ORDERED = {"sort_rows", "top_products", "top_k", "monthly_revenue", "revenue_trend", "quality_gate",
           "check_foreign_keys", "revenue_by_quarter", "revenue_rolling_3_months"}
NAMES = sorted(n[:-4].lower() for n in dir(Q) if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, tables)
    problems = diff(result, tables, getattr(Q, name.upper() + "_SQL"), ordered=name in ORDERED)
    assert not problems, problems
