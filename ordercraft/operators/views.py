"""Dashboard figures for every saved dashboard view in one job.

A view filters on up to four dimensions (category, region, segment, order
month).  Pairing each view with the order lines it matches would grow as
views x lines, so the work runs in three steps instead:

1. the lines are aggregated once to *cells*: one row per combination of the
   four dimensions (plus the product or customer a figure needs), with
   partial sums, counts and first-row keys, so the next step never touches
   order lines;
2. the cells are merged per *filter in use*: a cell is kept for the filter
   patterns (which dimensions a view sets) under which some view selects it;
3. each view joins its pattern's rows on the values it sets; an unset
   dimension is aggregated away and matches as NULL <=> NULL.

Every step is a decomposable aggregate or an equi-join on small inputs, and
distinct counts stay exact because each view reads exactly one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import merged_money, money_partials, month_key, null_last_key, ratio_or_zero
from ordercraft.operators import reports

DIMENSIONS = ("category", "region", "segment", "month")


def _key(dimension: str) -> str:
    return f"_d_{dimension}"


def _bits(present) -> Column:
    return reduce(
        lambda a, b: a + b,
        [F.when(present(d), F.lit(1 << i)).otherwise(F.lit(0)) for i, d in enumerate(DIMENSIONS)],
    )


def normalise_views(views: DataFrame) -> DataFrame:
    """view_id, the four choices with empty text as NULL, and the pattern bitmask."""
    chosen = [F.when(F.col(d) != F.lit(""), F.col(d)).alias(_key(d)) for d in DIMENSIONS]
    out = views.select("view_id", *chosen)
    return out.withColumn("_pattern", _bits(lambda d: F.col(_key(d)).isNotNull()))


def _cells(lines: DataFrame, extra_keys: dict[str, Column], partials: list[Column]) -> DataFrame:
    """Lines aggregated to one row per dimension combination and extra key."""
    keys = {_key(d): (month_key("order_date") if d == "month" else F.col(d)) for d in DIMENSIONS}
    keys.update(extra_keys)
    grouped = lines.groupBy(*[v.alias(k) for k, v in keys.items()])
    return grouped.agg(*partials) if partials else grouped.agg(F.count(F.lit(1)).alias("_n"))


def _rolled(cells: DataFrame, norm: DataFrame, extra_keys: tuple[str, ...], merges: list[Column]) -> DataFrame:
    """Cells merged to one row per filter in use and extra key.

    Each cell is offered to every pattern, and the semi-join keeps it only where some
    view has that filter, so cells nobody asks for are dropped before the shuffle.
    """
    keys = ["_pattern", *[_key(d) for d in DIMENSIONS]]
    every = F.explode(F.array(*[F.lit(p) for p in range(1 << len(DIMENSIONS))]))
    offered = cells.withColumn("_pattern", every).withColumns({
        _key(d): F.when(F.col("_pattern").bitwiseAND(F.lit(1 << i)) != 0, F.col(_key(d))) for i, d in enumerate(DIMENSIONS)
    })
    wanted = _match(offered, norm.select(*keys).distinct(), "left_semi")
    return wanted.groupBy(*keys, *extra_keys).agg(*merges)


def _match(norm: DataFrame, grouped: DataFrame, how: str) -> DataFrame:
    v, g = norm.alias("v"), grouped.alias("g")
    cond = F.col("v._pattern") == F.col("g._pattern")
    for d in DIMENSIONS:
        cond = cond & F.col(f"v.{_key(d)}").eqNullSafe(F.col(f"g.{_key(d)}"))
    return v.join(g, cond, how)


def _money(c: str) -> Column:
    return F.coalesce(merged_money(c), F.lit(0.0))


def view_kpis(views: DataFrame, lines: DataFrame) -> DataFrame:
    """Headline figures per view; a view matching nothing gets five zeros.

    Sums roll up from cells of the four dimensions alone; the distinct
    customer count rolls up from (dimensions, customer) cells, which carry no
    measures.  The two rolled tables meet on their group keys.
    """
    norm = normalise_views(views)
    sums = _rolled(
        _cells(lines, {}, [*money_partials("sales", "_s"), *money_partials("profit", "_p"),
                           F.count(F.lit(1)).alias("_n")]),
        norm,
        (),
        [_money("_s").alias("total_sales"), _money("_p").alias("total_profit"), F.sum("_n").alias("total_orders")],
    )
    customers = _rolled(
        _cells(lines, {"_customer": F.col("customer_id")}, []),
        norm,
        (),
        [F.count_distinct("_customer").alias("unique_customers")],
    )
    keys = ["_pattern", *[_key(d) for d in DIMENSIONS]]
    cond = [sums[k].eqNullSafe(customers[k]) for k in keys]
    rolled = sums.join(customers, cond, "inner").select(
        *[sums[k] for k in keys], "total_sales", "total_profit", "total_orders", "unique_customers"
    )
    joined = _match(norm, rolled, "left")
    orders = F.coalesce(F.col("g.total_orders"), F.lit(0)).cast("bigint")
    sales = F.coalesce(F.col("g.total_sales"), F.lit(0.0))
    return joined.select(
        F.col("v.view_id").alias("view_id"),
        sales.alias("total_sales"),
        F.coalesce(F.col("g.total_profit"), F.lit(0.0)).alias("total_profit"),
        orders.alias("total_orders"),
        ratio_or_zero(sales, orders).alias("avg_order_value"),
        F.coalesce(F.col("g.unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
    )


def view_margin_by_region(views: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales, profit and margin per view and region present among its rows."""
    norm = normalise_views(views)
    cells = _cells(
        lines, {"_region": F.col("region")}, [*money_partials("sales", "_s"), *money_partials("profit", "_p")]
    )
    rolled = _rolled(cells, norm, ("_region",), [_money("_s").alias("sales"), _money("_p").alias("profit")])
    return _match(norm, rolled, "inner").select(
        F.col("v.view_id").alias("view_id"),
        F.col("g._region").alias("region"),
        F.col("g.sales").alias("sales"),
        F.col("g.profit").alias("profit"),
        ratio_or_zero(F.col("g.profit"), F.col("g.sales"), 100.0).alias("margin_pct"),
    )


def view_top_products(views: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of every view, ranked 1..k within the view.

    Products are ranked within each group of lines that some filter selects, and
    only the first ``k`` of a group meet the views that ask for it.
    """
    norm = normalise_views(views)
    first = F.struct(null_last_key("row_id", "category").alias("k"), F.col("category").alias("v"))
    cells = _cells(
        lines,
        {"_product": F.col("product_name")},
        [
            F.min(first).alias("_first"),
            *money_partials("sales", "_s"),
            *money_partials("profit", "_p"),
            F.count(F.lit(1)).alias("_n"),
        ],
    )
    rolled = _rolled(
        cells,
        norm,
        ("_product",),
        [
            F.min("_first")["v"].alias("category"),
            _money("_s").alias("sales"),
            _money("_p").alias("profit"),
            F.sum("_n").alias("rows"),
        ],
    )
    # Views of the same filter share a group, and no view needs more than its first k.
    in_group = Window.partitionBy("_pattern", *[_key(d) for d in DIMENSIONS]).orderBy(*reports.product_order())
    best = (
        rolled.withColumnRenamed("_product", "product_name")
        .withColumn("rank", F.row_number().over(in_group)).filter(F.col("rank") <= k)
    )
    return _match(norm, best, "inner").select(
        F.col("v.view_id").alias("view_id"),
        *[F.col(f"g.{c}").alias(c) for c in ("rank", "product_name", "category", "sales", "profit", "rows")],
        ratio_or_zero(F.col("g.profit"), F.col("g.sales"), 100.0).alias("margin_pct"),
    )
