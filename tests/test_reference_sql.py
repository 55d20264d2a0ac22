"""Every job that has reference SQL returns exactly what the SQL states."""

import pytest

from ordercraft import jobs
from ordercraft.jobs import reference_sql, reference_sql_names
from tests.oracle import assert_same, duck

JOB = {
    "filter_nulls": jobs.filter_sales_nulls,
    "filter_dimensions": jobs.dimension_filter,
    "filter_month": jobs.month_filter,
    "filter_recent": jobs.recent_orders,
    "coerce_features": jobs.coerce_model_features,
    "drop_incomplete": jobs.complete_rows,
}
# Fitted values agree with the SQL solver to about ten significant digits.
DIGITS = {"predict_profit": 7, "product_summary": 8, "profit_model_fit": 8, "prediction_rmse": 8}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    job = JOB.get(name) or getattr(jobs, name)
    assert_same(job(spark, folder), duck(folder), reference_sql(name), DIGITS.get(name, 9))
