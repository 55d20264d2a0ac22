"""Physical plans keep the properties large inputs need: pushdown, pruning, no wide reads."""

import contextlib
import io
import re

from ordercraft import jobs
from ordercraft.operators import cube
from ordercraft.operators.filters import DashboardFilter
from ordercraft.plans.load import validated_lines


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_month_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.kpi_summary(spark, sf_small, DashboardFilter(region="West", month="2024-03")))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "GreaterThanOrEqual(order_date,2024-03-01)" in pushed
    assert "LessThanOrEqual(order_date,2024-03-31)" in pushed and "EqualTo(region,West)" in pushed
    (schema,) = _read_schemas(plan)
    assert "product_name" not in schema and "ship_mode" not in schema


def test_parsing_reads_only_needed_text(spark, sf_small):
    plan = _plan(jobs.accepted_margin_by_region(spark, sf_small))
    (schema,) = _read_schemas(plan)
    for unused in ("product_name", "ship_date", "city", "quantity", "discount"):
        assert unused not in schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_summary_is_one_scan(spark, sf_small):
    plan = _plan(jobs.quality_summary(spark, sf_small))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_profiles_are_cut_by_a_broadcast_semi_join(spark, sf_small):
    plan = _plan(jobs.customer_table(spark, sf_small))
    assert "BroadcastHashJoin LeftSemi" in plan or "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_view_figures_never_pair_views_with_lines(spark, sf_small):
    plan = _plan(jobs.view_kpis(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # cells that no view asks for are dropped before they are shuffled and merged
    assert "LeftSemi" in plan and plan.index("LeftSemi") < plan.index("count(distinct")


def test_customer_table_aggregates_the_lines_once(spark, sf_small):
    plan = _plan(jobs.customer_table(spark, sf_small))
    assert "warehouse_lines" not in plan and "customer_profiles" in plan


def test_anomaly_figures_stage_only_their_columns(spark, sf_small):
    (schema,) = _read_schemas(_plan(jobs.anomaly_count(spark, sf_small)))
    assert schema == "_score:double"
    (schema,) = _read_schemas(_plan(jobs.anomaly_points(spark, sf_small)))
    assert "order_id" not in schema


def test_cube_tasks_grow_in_number_with_the_lines(spark, sf_small, monkeypatch):
    monkeypatch.setattr(cube, "TASK_LINES", 50)
    lines = jobs.warehouse(spark, sf_small)
    (tasks,) = re.findall(r"hashpartitioning\(customer_id#\d+, (\d+)\)", _plan(cube.dashboard_cube(lines)))
    assert int(tasks) == lines.count() // 50 + 1


def test_dates_are_read_without_datetime_patterns(spark, sf_small):
    assert "gettimestamp" not in _plan(validated_lines(jobs.raw_lines(spark, sf_small))).lower()


def test_load_stages_rows_unsorted(spark, sf_small):
    # a folder for each value of is_rejected would need all rows of a task sorted
    assert not any("is_rejected=" in file for file in jobs.sales_load(spark, sf_small).inputFiles())


def test_only_scans_of_few_splits_are_shuffled(spark, workdir):
    cores = spark.sparkContext.defaultParallelism
    for splits, shuffled in ((1, True), (cores - 1, False)):
        spark.range(1000).repartition(splits).write.parquet(f"{workdir}/{splits}")
        table = spark.read.parquet(f"{workdir}/{splits}")
        assert table.rdd.getNumPartitions() == splits
        assert ("RoundRobinPartitioning" in _plan(jobs.spread(table))) == shuffled
