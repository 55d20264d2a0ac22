"""What the order history tells: who comes back, what sells together, where sales head.

Each analysis first reduces order lines to one row per key and month (or per order and
product), so a customer, state or product that holds a large part of all lines is
small before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import merged_money, money_partials, money_sum, month_key, zero_if_null
from ordercraft.sources.scratch import staged


def _month_number(d: Column | str) -> Column:
    """Calendar months since year 0, so that a difference is a number of months."""
    return F.year(d) * 12 + F.month(d)


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Activity and sales per month since the first order, by month of the first order.

    ``active_customers`` and ``sales`` are those of the cohort's customers in the month
    ``months_since`` after ``cohort_month``; months without any of them are absent.
    Lines without a customer or an order date are left out.
    """
    monthly = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(*money_partials("sales", "sold"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        monthly.withColumn("cohort", first)
        .groupBy("cohort", (_month_number("month") - _month_number("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"), zero_if_null(merged_money("sold")).alias("sales"))
    )
    # every customer of a cohort is active in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return activity.withColumn("cohort_size", size).select(
        month_key("cohort").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "sales",
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every two products that share an order, with their orders and their lift.

    ``lift`` is how many times more often they meet than two products would by chance.
    Repeated lines of an order count once; lines without an order or a product are left
    out.  The result holds every pair of every order, so it grows with the square of an
    order's length, and with nothing else; long orders are split by the skew join.
    """
    items = staged(lines.select("order_id", "product_id").dropna().distinct(), "order-products")
    orders = items.select("order_id").distinct().count()
    held = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    counted = items.join(held, "product_id")

    def side(name: str) -> DataFrame:
        return counted.select(
            "order_id", F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}")
        )

    pairs = side("a").join(side("b"), "order_id").where("product_a < product_b")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_together"))
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * F.lit(float(orders)) / by_chance).alias("lift"),
        )
    )


def branch_forecast(lines: DataFrame) -> DataFrame:
    """Sales and profit expected of each state in the month of the latest order.

    That month is still running, so the least-squares lines go through the monthly totals
    before it, from the state's first month on; a month without lines totals 0.  States
    that first sold in the running month are absent.
    """
    latest = lines.agg(F.max("order_date")).first()[0]
    running = F.lit(latest and latest.replace(day=1)).cast("date")
    monthly = (
        lines.where(F.col("order_date") < running)
        .groupBy("state", _month_number("order_date").alias("month"))
        .agg(*(zero_if_null(money_sum(c)).alias(c) for c in ("sales", "profit")))
    )
    # Places count from the middle of the series; empty months then add nothing to either sum.
    months = _month_number(running) - F.min("month").over(Window.partitionBy("state"))
    from_end = _month_number(running) - F.col("month")
    placed = monthly.withColumn("months", months).withColumn("place", (F.col("months") + 1) / 2 - from_end)
    sums = placed.groupBy("state", "months").agg(
        *(F.sum(c).alias(c) for c in ("sales", "profit")),
        *(F.sum(F.col("place") * F.col(c)).alias(f"{c}_moment") for c in ("sales", "profit")),
    )

    def predicted(c: str) -> Column:
        n = F.col("months").cast("double")
        slope = 12 * F.col(f"{c}_moment") / F.greatest(n * (n * n - 1), F.lit(1.0))
        return F.round(F.col(c) / n + slope * (n + 1) / 2, 6).alias(f"predicted_{c}")

    return sums.select("state", month_key(running).alias("forecast_month"), "months", predicted("sales"), predicted("profit"))
