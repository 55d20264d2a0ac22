"""The load job: parse, validate, split, report and write the two tables.

The raw text is parsed and validated in one pass and staged once as Parquet.
The accepted and rejected writes filter the stage, and the report reads two
columns, so the expensive CSV parse never runs twice and a lost executor
recomputes from the stage, not from the raw files.  The stage is one folder:
parting it by ``is_rejected`` would sort all rows of a task in memory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.quality import rejection_breakdown, sort_report
from ordercraft.operators.validation import validate
from ordercraft.schema import ACCEPTED_TABLE, BREAKDOWN_TABLE, ORDER_LINE_COLUMNS, REJECTED_TABLE
from ordercraft.sources.scratch import run_folder
from ordercraft.sources.tables import TableStore

VALIDATED_COLUMNS = (*ORDER_LINE_COLUMNS, "rejection_reasons", "is_rejected")
log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """What a load produced: the staged validated rows and the report figures.

    ``breakdown`` (position, reasons, rows) is the table the load wrote: free text in
    segments makes the number of reasons unbounded, so report lines show the most
    frequent ones only.
    """

    validated: DataFrame
    input_rows: int
    accepted_rows: int
    rejected_rows: int
    breakdown: DataFrame

    def report_lines(self, max_reasons: int = 50) -> list[str]:
        share = (lambda n: f"{100.0 * n / self.input_rows:.2f}%") if self.input_rows else (lambda n: "n/a")
        lines = [
            f"input rows: {self.input_rows}",
            f"accepted rows: {self.accepted_rows} ({share(self.accepted_rows)})",
            f"rejected rows: {self.rejected_rows} ({share(self.rejected_rows)})",
        ]
        reasons = self.breakdown.orderBy("position").limit(max_reasons)
        lines += [f"  {r['rejection_reasons']}: {r['rows']}" for r in reasons.collect()]
        return lines


def validated_lines(raw: DataFrame, **parse_options) -> DataFrame:
    """Typed order lines with ``rejection_reasons`` and ``is_rejected``; lazy."""
    return validate(parse_order_lines(raw, **parse_options)).select(*VALIDATED_COLUMNS)


def run_sales_load(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    staging: str | None = None,
    **parse_options,
) -> LoadResult:
    """Replace ``sales_data``, ``sales_data_rejected`` and the count per combination of
    reasons, ``sales_data_rejection_reasons``, from ``raw``.

    The rejected table is written even when it is empty, so rejects of an
    earlier run never remain.  A failed write raises.
    """
    staging = staging or run_folder(spark, "sales-load")
    validated = validated_lines(raw, **parse_options)
    # The counts are gathered while the stage is written: no extra pass.
    counts = Observation("load_counts")
    observed = validated.observe(
        counts,
        F.count_if(~F.col("is_rejected")).alias("accepted"),
        F.count_if(F.col("is_rejected")).alias("rejected"),
    )
    observed.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)

    accepted_rows = staged.filter(~F.col("is_rejected")).select(*ORDER_LINE_COLUMNS)
    store.write(accepted_rows, ACCEPTED_TABLE)
    rejected_rows = staged.filter(F.col("is_rejected")).select(*ORDER_LINE_COLUMNS, "rejection_reasons")
    store.write(rejected_rows, REJECTED_TABLE)

    store.write(sort_report(rejection_breakdown(staged)), BREAKDOWN_TABLE)
    breakdown = store.read(spark, BREAKDOWN_TABLE)
    accepted, rejected = counts.get["accepted"], counts.get["rejected"]
    result = LoadResult(staged, accepted + rejected, accepted, rejected, breakdown)
    if log.isEnabledFor(logging.INFO):
        for line in result.report_lines():
            log.info(line)
    return result
