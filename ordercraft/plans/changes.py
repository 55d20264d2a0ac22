"""The incremental refresh: only months with changed lines are written again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordercraft.functions import month_key, nan_to_null
from ordercraft.schema import ORDER_LINE_COLUMNS, TYPED_SCHEMA
from ordercraft.sources.scratch import staged

MONTH = "order_month"


@dataclass(frozen=True)
class MonthlyLines:
    """Order lines as Parquet with one folder per order month, each replaceable on its own."""

    path: str

    def write(self, lines: DataFrame) -> None:
        """Replace the whole table."""
        self._gathered(with_month(lines)).write.mode("overwrite").partitionBy(MONTH).parquet(self.path)

    def read(self, spark: SparkSession, months: list[str] | None = None) -> DataFrame:
        """The 21 columns and ``order_month``; with ``months``, only their folders are read."""
        schema = StructType([*TYPED_SCHEMA.fields, StructField(MONTH, StringType())])
        lines = spark.read.schema(schema).parquet(self.path)
        return lines if months is None else lines.where(F.col(MONTH).isin(months))

    def replace(self, lines: DataFrame, months: list[str]) -> None:
        """Put ``lines``, all of them from ``months``, in place of what the table holds of these months."""
        self._gathered(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(self.path)
        left = {r[0] for r in lines.select(MONTH).distinct().collect()}
        for month in set(months) - left:
            lines.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{self.path}/{MONTH}={month}")

    @staticmethod
    def _gathered(lines: DataFrame) -> DataFrame:
        # rebalancing splits a month that is too large for one task and one file
        return lines.hint("rebalance", F.col(MONTH))


def with_month(lines: DataFrame) -> DataFrame:
    """The 21 columns and ``order_month``."""
    return lines.select(*ORDER_LINE_COLUMNS, F.coalesce(month_key("order_date"), F.lit("undated")).alias(MONTH))


def _comparable(lines: DataFrame) -> DataFrame:
    """NaN as NULL and negative zero as zero, so that equal lines have equal values."""
    floats = [f.name for f in TYPED_SCHEMA if f.dataType.typeName() == "double"]
    return lines.withColumns({c: nan_to_null(F.col(c) + F.lit(0.0)) for c in floats})


def _changed_months(before: DataFrame, after: DataFrame) -> list[str]:
    """Months whose lines differ: by number, or by the sums of two 64-bit hashes of all values."""
    # hashes pass over NULLs, so where they stand is hashed too
    values = [*ORDER_LINE_COLUMNS, F.array(*(F.col(c).isNull() for c in ORDER_LINE_COLUMNS))]
    marks = [F.count("*"), *(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2))]

    def marked(lines: DataFrame, name: str) -> DataFrame:
        return _comparable(lines).groupBy(MONTH).agg(F.struct(*marks).alias(name))

    both = marked(before, "before").join(marked(after, "after"), MONTH, "full")
    return sorted(r[0] for r in both.where("not before <=> after").select(MONTH).collect())


def refresh_changed_lines(spark: SparkSession, table: MonthlyLines, accepted: DataFrame) -> DataFrame:
    """Bring ``table`` to the state ``accepted`` and return the lines whose number of copies changed.

    Lines have no key, so a line is its 21 values; one with an altered value is one line gone
    and another one new.  ``copies_before`` and ``copies_after`` say how often it stands in
    each state.  Both states are first compared by a few numbers per month; only months that
    differ are compared line by line and written again.  A refresh that was cut short leaves
    some of these months as they were, and the next one finds them.

    ``accepted`` is read twice, for the comparison and for the months that differ: pass stored
    lines, such as those that a load has staged.
    """
    state = with_month(accepted)
    months = _changed_months(table.read(spark), state)
    after = staged(state.where(F.col(MONTH).isin(months)), "changed-months")
    copies = {"copies_before": table.read(spark, months), "copies_after": after}
    sides = [
        _comparable(lines).select(*ORDER_LINE_COLUMNS, *(F.lit(int(c == side)).cast("long").alias(c) for c in copies))
        for side, lines in copies.items()
    ]
    changes = staged(
        sides[0].unionByName(sides[1]).groupBy(*ORDER_LINE_COLUMNS)
        .agg(*(F.sum(c).alias(c) for c in copies)).where("copies_before <> copies_after"),
        "changed-lines",
    )
    if months:
        table.replace(after, months)
    return changes
