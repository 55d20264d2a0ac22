"""The recovery job: rejected feed lines, read again in the formats of the order simulator.

The simulator writes ISO dates and discounts as fractions, which the load's rules turn
down or misread.  Lines that pass once they are read that way join the accepted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions import parse_decimal, parse_iso_date
from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.deliveries import DELIVERY, first_deliveries
from ordercraft.operators.validation import validate
from ordercraft.schema import ACCEPTED_TABLE, ORDER_LINE_COLUMNS, REJECTED_TABLE
from ordercraft.sources.scratch import staged
from ordercraft.sources.tables import TableStore


def reread_rejected_lines(feed: DataFrame) -> DataFrame:
    """Every counted feed line that the load rejects, as the second reading sees it.

    Dates may also be ``yyyy-MM-dd``, and a discount from 0 to 1 without a percent sign is
    a fraction.  ``rejection_reasons`` are those that remain, and ``recovered`` is true
    when none do.
    """
    given = first_deliveries(feed).withColumn("given", F.struct(*ORDER_LINE_COLUMNS))
    first = validate(parse_order_lines(given, keep=(*DELIVERY, "given")))
    rejected = first.where("is_rejected").select(*DELIVERY, "given.*")

    fraction = parse_decimal("discount")
    simulated = {
        "order_date": parse_iso_date("order_date"),
        "ship_date": parse_iso_date("ship_date"),
        "discount": F.when(fraction.between(0, 1), fraction),
    }
    marked = rejected.withColumns({f"simulated_{c}": value for c, value in simulated.items()})
    second = parse_order_lines(marked, keep=(*DELIVERY, *(f"simulated_{c}" for c in simulated)))
    # only the simulator's reading tells a fraction from a percentage, so it goes first
    second = second.withColumns({c: F.coalesce(f"simulated_{c}", c) for c in simulated})
    return validate(second).select(
        *DELIVERY, *ORDER_LINE_COLUMNS, "rejection_reasons", (~F.col("is_rejected")).alias("recovered")
    )


def run_recovery(spark: SparkSession, feed: DataFrame, store: TableStore) -> DataFrame:
    """Add the recovered lines to ``sales_data`` and replace ``sales_data_rejected`` by the rest.

    Each run adds its lines, so a feed should be recovered once.
    """
    lines = staged(reread_rejected_lines(feed), "recovery")
    store.append(lines.where("recovered").select(*ORDER_LINE_COLUMNS), ACCEPTED_TABLE)
    store.write(lines.where("not recovered").select(*ORDER_LINE_COLUMNS, "rejection_reasons"), REJECTED_TABLE)
    return lines
