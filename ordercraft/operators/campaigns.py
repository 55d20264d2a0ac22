"""Whether newsletter readers and voucher holders buy more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import merged_money, money_partials, zero_if_null


def profile_periods(profiles: DataFrame) -> DataFrame:
    """(customer_id, valid_from, valid_until, newsletter, voucher): which profile held on which days.

    A profile holds from the UTC day of its update until the day before the next one.  The
    last update of a day counts; of several at the same moment the greatest (gender, age,
    newsletter, voucher), NULL being the lowest.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)).cast("int"))
    latest = F.max(F.struct("updated_at", "gender", "age", "newsletter", "voucher")).alias("latest")
    next_day = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return profiles.groupBy("customer_id", day.alias("valid_from")).agg(latest).select(
        "customer_id", "valid_from", next_day.alias("valid_until"), "latest.newsletter", "latest.voucher"
    )


def campaign_sales(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers, lines, sales and profit by the newsletter and voucher setting on the day of the order.

    ``has_profile`` is false where the customer had no profile yet.  Lines are reduced to
    one row per customer and day before they meet the profiles, so a customer with very
    many lines brings no more rows than there are days.
    """
    days = lines.groupBy("customer_id", "order_date").agg(
        *money_partials("sales", "sold"), *money_partials("profit", "earned"), F.count("*").alias("rows")
    )
    periods = profile_periods(profiles).withColumnRenamed("customer_id", "owner")
    held = (F.col("customer_id") == F.col("owner")) & (F.col("valid_from") <= F.col("order_date")) & (
        F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until"))
    )
    keys, parts = ("has_profile", "newsletter", "voucher"), ("sold", "sold_rest", "earned", "earned_rest", "rows")
    per_customer = (
        days.join(periods, held, "left").withColumn("has_profile", F.col("owner").isNotNull())
        .groupBy(*keys, "customer_id").agg(*(F.sum(p).alias(p) for p in parts))
    )
    return per_customer.groupBy(*keys).agg(
        F.count("customer_id").alias("customers"), F.sum("rows").alias("order_lines"),
        zero_if_null(merged_money("sold")).alias("total_sales"), zero_if_null(merged_money("earned")).alias("total_profit"),
    ).withColumn("sales_per_customer", F.try_divide("total_sales", "customers"))
