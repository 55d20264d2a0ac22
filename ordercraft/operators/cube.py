"""Headline figures of every possible dashboard selection, worked out in advance."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import merged_money, money_partials, month_key, zero_if_null
from ordercraft.operators.views import DIMENSIONS

# Lines of one task; each is offered to 16 selections.
TASK_LINES = 50_000


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """One row per selection of category, region, segment and month that keeps any line.

    A column is NULL where the selection leaves it open.  Missing and empty values cannot
    be selected; their lines count where that column is open.  Lines are reduced to one
    row per combination and customer before each is offered to the 16 selections it
    belongs to, and customers are counted by grouping, so none of them is gathered.
    Tasks grow in number with the lines, not in size.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // TASK_LINES + 1)
    value = {d: month_key("order_date") if d == "month" else F.col(d) for d in DIMENSIONS}
    chosen_by = lines.select(*(F.when(v != "", v).alias(d) for d, v in value.items()), "customer_id", "sales", "profit")
    cells = chosen_by.repartition(tasks, *DIMENSIONS, "customer_id").groupBy(*DIMENSIONS, "customer_id").agg(
        *money_partials("sales", "sold"), *money_partials("profit", "earned"), F.count("*").alias("rows")
    )

    def selection(chosen: tuple[bool, ...]) -> Column:
        fields = [(F.col(d) if own else F.lit(None).cast("string")).alias(d) for d, own in zip(DIMENSIONS, chosen)]
        possible = F.lit(True)
        for d, own in zip(DIMENSIONS, chosen):
            possible = possible & F.col(d).isNotNull() if own else possible
        return F.when(possible, F.struct(*fields))

    selections = F.array_compact(F.array(*map(selection, product((False, True), repeat=len(DIMENSIONS)))))
    parts = ["sold", "sold_rest", "earned", "earned_rest", "rows"]
    per_customer = (
        cells.repartition(tasks, "customer_id").select(F.explode(selections).alias("selected"), "customer_id", *parts)
        .groupBy("selected", "customer_id").agg(*(F.sum(p).alias(p) for p in parts))
    )
    return (
        per_customer.groupBy("selected").agg(
            zero_if_null(merged_money("sold")).alias("total_sales"),
            zero_if_null(merged_money("earned")).alias("total_profit"),
            F.sum("rows").alias("total_orders"),
            F.count("customer_id").alias("unique_customers"),
        )
        .select(
            "selected.*", "total_sales", "total_profit", "total_orders",
            (F.col("total_sales") / F.col("total_orders")).alias("avg_order_value"), "unique_customers",
        )
    )
