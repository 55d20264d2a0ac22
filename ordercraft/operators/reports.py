"""Dashboard figures, tables and choices, computed on the cluster.

All sums treat NaN as NULL, skip NULLs and are 0 over no rows; rows with a
missing measure still count as rows.  Group keys compare exactly, and NULL is
a group of its own.  Every aggregate is decomposable (sum, count, min over a
struct), so partial aggregation runs before the shuffle and a hot customer or
product never gathers its rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import first_by, format_money, format_percent, money_sum, month_key, nan_to_null, ratio_or_zero, zero_if_null
from ordercraft.operators.filters import DashboardFilter
from ordercraft.operators.ranking import top_k
from ordercraft.sources.scratch import staged

NO_FILTER = DashboardFilter()


def kpi_columns(count_orders_by: str | None = None) -> list[Column]:
    """Headline figures; ``total_orders`` counts lines unless an order key is named."""
    total_sales = zero_if_null(money_sum("sales"))
    orders = F.count(F.lit(1)) if count_orders_by is None else F.count_distinct(count_orders_by)
    return [
        total_sales.alias("total_sales"),
        zero_if_null(money_sum("profit")).alias("total_profit"),
        orders.alias("total_orders"),
        ratio_or_zero(total_sales, orders).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def kpi_summary(
    lines: DataFrame, filt: DashboardFilter = NO_FILTER, count_orders_by: str | None = None
) -> DataFrame:
    """Total sales and profit, line count, average line value and distinct customers.

    As on the dashboard, "orders" are order lines; ``count_orders_by="order_id"``
    counts distinct orders instead (and the average becomes per order).
    """
    return filt.apply(lines).agg(*kpi_columns(count_orders_by))


def kpi_cards(lines: DataFrame) -> DataFrame:
    """The headline figures as the dashboard's cards print them, one row per card.

    Sums are exact; only the text is rounded, half away from zero.
    """
    margin = ratio_or_zero(F.col("total_profit"), F.col("total_sales"), 100.0)
    cards = {
        "Total sales": format_money("total_sales"), "Total profit": format_money("total_profit"),
        "Profit margin": format_percent(margin), "Orders": F.format_number("total_orders", 0),
        "Average order": format_money("avg_order_value"), "Customers": F.format_number("unique_customers", 0),
    }
    card = F.explode(F.array(*(F.struct(F.lit(name).alias("card"), text.alias("text")) for name, text in cards.items())))
    return kpi_summary(lines).select(card.alias("c")).select("c.*")


def sales_by_category(lines: DataFrame, filt: DashboardFilter = NO_FILTER) -> DataFrame:
    return filt.apply(lines).groupBy("category").agg(zero_if_null(money_sum("sales")).alias("sales"))


def monthly_sales(lines: DataFrame, filt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Sales per ``YYYY-MM`` of order date; months without rows are absent."""
    return (
        filt.apply(lines)
        .groupBy(month_key("order_date").alias("month"))
        .agg(zero_if_null(money_sum("sales")).alias("sales"))
    )


def margin_columns() -> list[Column]:
    sales = zero_if_null(money_sum("sales"))
    profit = zero_if_null(money_sum("profit"))
    return [
        sales.alias("sales"),
        profit.alias("profit"),
        ratio_or_zero(profit, sales, 100.0).alias("margin_pct"),
    ]


def margin_by_region(lines: DataFrame, filt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Sales, profit and 100 * profit / sales per region (0 unless sales > 0)."""
    return filt.apply(lines).groupBy("region").agg(*margin_columns())


def segment_monthly_sales(lines: DataFrame, filt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Sales per segment (NULL a group) and order month: the trend split by segment."""
    return (
        filt.apply(lines)
        .groupBy("segment", month_key("order_date").alias("month"))
        .agg(zero_if_null(money_sum("sales")).alias("sales"))
    )


def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Per ship mode (NULL a group): rows, rows with a ship date, rows shipped
    before their order date, and the mean and largest delay in days over rows
    that ship on or after the order date."""
    delay = F.datediff("ship_date", "order_date")
    on_time = F.when(delay >= 0, delay)
    return lines.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ship_date").alias("shipped_rows"),
        F.count_if(delay < 0).alias("shipped_before_order"),
        (F.sum(on_time).cast("double") / F.count(on_time)).alias("avg_delay_days"),
        F.max(on_time).alias("max_delay_days"),
    )


def rows_by_segment(lines: DataFrame, filt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Rows (not customers) per segment."""
    return filt.apply(lines).groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))


def product_columns() -> list[Column]:
    """Per product: the first category by (row_id, category), sums and rows."""
    return [
        first_by("category", "row_id", "category").alias("category"),
        zero_if_null(money_sum("sales")).alias("sales"),
        zero_if_null(money_sum("profit")).alias("profit"),
        F.count(F.lit(1)).alias("rows"),
    ]


def _finish_products(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("margin_pct", ratio_or_zero(F.col("profit"), F.col("sales"), 100.0))


def predicted_profit(coefficients: tuple[float, float, float, float]) -> Column:
    """``b0 + b1*sales + b2*quantity + b3*discount`` from literal coefficients."""
    b0, b1, b2, b3 = coefficients
    return (
        F.lit(b0)
        + F.lit(b1) * nan_to_null("sales")
        + F.lit(b2) * F.col("quantity").cast("double")
        + F.lit(b3) * nan_to_null("discount")
    )


def product_summary(
    lines: DataFrame,
    coefficients: tuple[float, float, float, float],
    filt: DashboardFilter = NO_FILTER,
) -> DataFrame:
    """Per product name: first category, sums, rows, margin, mean prediction and sign.

    The category is the one on the product's row with the smallest
    ``(row_id, category)``.  ``avg_predicted_profit`` averages the model's
    prediction over the product's rows that have all three inputs.
    """
    prediction = predicted_profit(coefficients)
    grouped = filt.apply(lines).groupBy("product_name").agg(
        *product_columns(),
        (money_sum(prediction) / F.count(prediction)).alias("avg_predicted_profit"),
    )
    return _finish_products(grouped).select(
        "product_name",
        "category",
        "sales",
        "profit",
        "rows",
        "margin_pct",
        "avg_predicted_profit",
        F.when(F.col("profit") >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("profit_sign"),
    )


def product_order() -> list[Column]:
    """Sales descending, then name ascending with NULL last."""
    return [F.col("sales").desc(), F.col("product_name").asc_nulls_last()]


def top_products(lines: DataFrame, k: int = 10, filt: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ``k`` products with the highest sales, ties by name, NULL name last."""
    grouped = _finish_products(filt.apply(lines).groupBy("product_name").agg(*product_columns()))
    return top_k(grouped, product_order(), k).select(
        "rank", "product_name", "category", "sales", "profit", "rows", "margin_pct"
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per customer: display name, segment, revenue, purchases, profit and days active.

    The name is the first non-empty one by ``(row_id, customer_name)``, else
    the ID; the segment is the first by ``(row_id, segment)``.  Purchases count
    rows.  Days active run from the first to the last order date.
    """
    named = F.when(F.col("customer_name") != F.lit(""), F.col("customer_name"))
    grouped = lines.groupBy("customer_id").agg(
        first_by(named, "row_id", named, where=named.isNotNull()).alias("_name"),
        first_by("segment", "row_id", "segment").alias("segment"),
        zero_if_null(money_sum("sales")).alias("total_revenue"),
        F.count(F.lit(1)).alias("purchases"),
        zero_if_null(money_sum("profit")).alias("total_profit"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    return grouped.select(
        "customer_id",
        F.coalesce("_name", "customer_id").alias("customer_name"),
        "segment",
        "total_revenue",
        "purchases",
        (F.col("total_revenue") / F.col("purchases")).alias("avg_purchase_value"),
        "total_profit",
        F.coalesce(F.datediff("_last", "_first"), F.lit(0)).alias("days_active"),
    )


def customer_order() -> list[Column]:
    """Revenue descending, then customer ID ascending."""
    return [F.col("total_revenue").desc(), F.col("customer_id").asc()]


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties by ID; ignores dashboard filters."""
    ranked = top_k(customer_summary(lines), customer_order(), k)
    return ranked.select(
        "rank",
        "customer_id",
        "customer_name",
        "segment",
        "total_revenue",
        "purchases",
        "avg_purchase_value",
        "total_profit",
        "days_active",
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per customer: the latest ``updated_at``; ties by greatest values.

    NULL ranks lowest among tied values.  A max over a struct is decomposable,
    so a customer with many profile rows still aggregates partially per task.
    """
    key = F.struct(
        F.col("updated_at"),
        F.col("gender").isNotNull(), F.col("gender"),
        F.col("age").isNotNull(), F.col("age"),
        F.col("newsletter").isNotNull(), F.col("newsletter"),
        F.col("voucher").isNotNull(), F.col("voucher"),
    )
    latest = profiles.groupBy("customer_id").agg(F.max(key).alias("_p"))
    return latest.select(
        "customer_id",
        F.col("_p.gender").alias("gender"),
        F.col("_p.age").alias("age"),
        F.col("_p.newsletter").alias("newsletter"),
        F.col("_p.voucher").alias("voucher"),
    )


def customer_table(lines: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers with gender, age, newsletter and voucher of their latest profile.

    The ranked customers are staged, so the lines are aggregated once.  Profiles are
    first cut down to those customers, so only their rows are aggregated.
    """
    ranked = staged(top_customers(lines, k).select(
        "rank", "customer_id", "customer_name", "total_revenue", "purchases", "avg_purchase_value"
    ), "top-customers")
    wanted = profiles.join(ranked.select("customer_id"), "customer_id", "left_semi")
    return ranked.join(latest_profiles(wanted), "customer_id", "left").select(
        "rank",
        "customer_id",
        "customer_name",
        "total_revenue",
        "purchases",
        "avg_purchase_value",
        "gender",
        "age",
        "newsletter",
        "voucher",
    )


def buyers_without_profile(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers who bought but have no profile row (IDs compared exactly).

    Both sides are reduced to one row per customer before the anti-join, so
    the join moves customers, not order lines.
    """
    buyers = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        zero_if_null(money_sum("sales")).alias("total_revenue"),
    )
    known = profiles.select("customer_id").distinct()
    return buyers.join(known, "customer_id", "left_anti")


def profile_quality(profiles: DataFrame, lines: DataFrame, min_age: int = 16, max_age: int = 110) -> DataFrame:
    """One-row quality report of customer profiles.

    Rows and distinct customers; customers with more than one profile row;
    missing gender, age, newsletter and voucher; the number of distinct gender
    spellings (compared exactly); ages outside ``min_age..max_age`` (a buyer's
    plausible range, a parameter); and customers with a profile but no order
    line.  Repeated IDs are counted from a per-customer aggregate, and the
    no-purchase check anti-joins two per-customer tables, never order lines.
    """
    per_customer = profiles.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    buyers = lines.select("customer_id").distinct()
    idle = per_customer.join(buyers, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("profiles_without_purchases"))
    repeats = per_customer.agg(
        F.count(F.lit(1)).alias("distinct_customers"),
        F.count_if(F.col("_n") > 1).alias("customers_with_repeats"),
    )
    age = F.col("age")
    figures = profiles.agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.count_if(F.col("gender").isNull()).alias("gender_nulls"),
        F.count_distinct("gender").alias("gender_spellings"),
        F.count_if(age.isNull()).alias("age_nulls"),
        F.count_if((age < min_age) | (age > max_age)).alias("implausible_ages"),
        F.count_if(F.col("newsletter").isNull()).alias("newsletter_nulls"),
        F.count_if(F.col("voucher").isNull()).alias("voucher_nulls"),
    )
    # Three one-row tables: joining them is a fixed-size operation.
    return figures.crossJoin(F.broadcast(repeats)).crossJoin(F.broadcast(idle)).select(
        "profile_rows",
        "distinct_customers",
        "customers_with_repeats",
        "gender_nulls",
        "gender_spellings",
        "age_nulls",
        "implausible_ages",
        "newsletter_nulls",
        "voucher_nulls",
        "profiles_without_purchases",
    )


CHOICE_COLUMNS = ("category", "region", "segment", "ship_mode", "country_region", "sub_category")


def distinct_values(lines: DataFrame, columns: tuple[str, ...] = CHOICE_COLUMNS) -> DataFrame:
    """(column_name, value) for every distinct non-NULL value of each column, in one scan."""
    long = lines.select(*columns).unpivot([], list(columns), "column_name", "value")
    return long.filter(F.col("value").isNotNull()).distinct()


def value_frequencies(lines: DataFrame, columns: tuple[str, ...] = ("product_id", "customer_id")) -> DataFrame:
    """Share of rows holding each distinct non-NULL value, per column."""
    present = [c for c in columns if c in lines.columns]
    if not present:
        spark = lines.sparkSession
        return spark.createDataFrame([], "column_name string, value string, share double")
    long = lines.select(*present).unpivot([], present, "column_name", "value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # One row per column name: tiny and of known size, so it is broadcast.
    totals = counts.groupBy("column_name").agg(F.sum("_n").alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", (F.col("_n") / F.col("_total")).alias("share")
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look; reads only as many splits as it needs."""
    return df.limit(n)


def health_check(lines: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Total rows, whether there are any, and rows dated on or after ``as_of - days``."""
    recent = F.col("order_date") >= F.date_sub(F.lit(as_of).cast("date"), days)
    agg = lines.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(recent).alias("recent_rows"))
    return agg.select("total_rows", (F.col("total_rows") > 0).alias("has_rows"), "recent_rows")


__all__ = [
    "customer_summary",
    "customer_table",
    "distinct_values",
    "health_check",
    "kpi_summary",
    "margin_by_region",
    "monthly_sales",
    "preview_rows",
    "product_summary",
    "rows_by_segment",
    "sales_by_category",
    "top_customers",
    "top_products",
    "value_frequencies",
]
