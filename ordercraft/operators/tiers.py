"""Customer tiers by how much, how often and how lately a customer buys."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import money_sum, zero_if_null
from ordercraft.sources.scratch import staged

TIERS = ("VIP", "Regular", "Occasional")
COORDINATES = ("spent", "bought", "waited")


def customer_tiers(lines: DataFrame, starts: int = 6) -> DataFrame:
    """Revenue, purchases, days since the last order and tier of every customer.

    Tiers are the three groups of customers closest to their group's mean, on a logarithmic
    scale and with every measure weighing the same; the group with the highest revenue is
    VIP.  The grouping is started ``starts`` times from different customers and the closest
    result kept.  Fewer than three different kinds of customers form a tier each.  Lines
    without a customer or an order date are left out.
    """
    dated = lines.where("customer_id is not null and order_date is not null")
    latest = dated.agg(F.max("order_date").alias("latest"))
    customers = (
        dated.groupBy("customer_id")
        .agg(zero_if_null(money_sum("sales")).alias("revenue"), F.count("*").alias("purchases"), F.max("order_date").alias("last"))
        .join(F.broadcast(latest))
        .select("customer_id", "revenue", "purchases", F.date_diff("latest", "last").alias("days_since"))
        .withColumns({
            "spent": F.log1p(F.greatest("revenue", F.lit(0.0))), "bought": F.log("purchases"), "waited": F.log1p("days_since"),
        })
    )
    customers = staged(customers, "customers")
    scale = customers.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in COORDINATES for f in (F.avg, F.stddev_pop, F.min, F.max))).first()

    def scaled(c: str):
        # equal values may leave a spread of rounding errors, so their range decides
        constant = scale[f"min_{c}"] == scale[f"max_{c}"]
        return F.lit(0.0) if constant else (F.col(c) - scale[f"avg_{c}"]) / scale[f"stddev_pop_{c}"]

    if scale["min_spent"] is None:
        return customers.select("customer_id", "revenue", "purchases", "days_since", F.lit("").alias("tier"))
    points = VectorAssembler(inputCols=list(COORDINATES), outputCol="point").transform(
        customers.withColumns({c: scaled(c) for c in COORDINATES})
    )
    fits = (KMeans(k=len(TIERS), featuresCol="point", predictionCol="group", seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(starts))
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    centers = best.clusterCenters()
    by_revenue = sorted(range(len(centers)), key=lambda group: -centers[group][0])
    names = F.create_map(*(F.lit(v) for place, group in enumerate(by_revenue) for v in (group, TIERS[place])))
    return best.transform(points).select("customer_id", "revenue", "purchases", "days_since", names[F.col("group")].alias("tier"))
