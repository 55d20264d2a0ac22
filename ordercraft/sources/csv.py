"""Order-line CSV files: read as text, append new files, land into the raw zone.

Types are never inferred (inference costs a pass over the data and guesses
wrongly on untidy text); every column is read as a string under a fixed
schema and parsed later by explicit expressions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordercraft.schema import ORDER_LINE_COLUMNS, RAW_SCHEMA
from ordercraft.sources.csv_records import csv_records

# Options that write and read back every value unchanged: quotes inside a
# quoted field are doubled, white space is kept, NULL is an empty unquoted
# field and an empty string is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# On read, no text stands for NULL: only an empty unquoted field is NULL, and a
# quoted empty field stays an empty string.  (With the default null text ""
# both would read as NULL.)
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": None}


def column_of(header: str) -> str:
    """Column name of a header: ``Row ID`` is ``row_id``, ``Sub-Category`` is ``sub_category``."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def read_order_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """All-text order lines from CSV files with a header line.

    Columns are found by their header, in any order; further ones are left out, and a
    missing one raises ``ValueError``.  All files under ``path`` must have the same
    header: one that differs fails the read rather than shifting values.  Fields may
    hold line breaks; even so a large file is read by many tasks.  ``multiline=False``
    saves the search for such fields where there are none.  A missing path raises.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    headers = reader.csv(path).columns
    if not headers:
        return spark.createDataFrame([], RAW_SCHEMA)
    held = {column_of(h): h for h in reversed(headers)}
    if missing := [c for c in ORDER_LINE_COLUMNS if c not in held]:
        raise ValueError(f"no header for {', '.join(missing)} in {path}")
    schema = StructType([StructField(h, StringType()) for h in headers])
    if multiline:
        first = [h or "" for h in reader.option("header", "false").csv(path).head()]
        ddl = ", ".join(f"`{h.replace('`', '``')}` string" for h in headers)
        # from_csv() needs some text for NULL, so one is named that no field holds
        fields = F.from_csv("record", ddl, {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\0NULL\0"})
        rows = csv_records(spark, path, first).select(fields.alias("fields")).select("fields.*")
    else:
        rows = reader.schema(schema).option("enforceSchema", "false").csv(path)
    return rows.select(*(F.col(f"`{held[c]}`").alias(c) for c in ORDER_LINE_COLUMNS))


def collect_order_csv(spark: SparkSession, paths: list[str], multiline: bool = True) -> DataFrame:
    """All order lines of several sources, each with its own column order, repeats kept."""
    return reduce(DataFrame.unionByName, (read_order_csv(spark, path, multiline) for path in paths))


def append_order_csv(rows: DataFrame, folder: str) -> None:
    """Append rows as new CSV files, each with a header, in the raw column order.

    Spark's append mode only adds files, so files already in the folder stay
    byte for byte.
    """
    rows.select(*ORDER_LINE_COLUMNS).write.mode("append").options(**CSV_OPTIONS).csv(folder)


def land_raw(spark: SparkSession, source: str, target: str, multiline: bool = True) -> DataFrame:
    """Copy the delivered CSV into the raw zone as all-text Parquet, replacing the last copy.

    The source is resolved before anything is written, so a missing file fails
    the job with the previous raw copy intact.  Returns the landed copy.
    """
    raw = read_order_csv(spark, source, multiline)
    raw.schema  # resolves the path now; raises before the target is touched
    raw.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
