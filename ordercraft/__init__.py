"""ordercraft: retail order-line analytics as composable Spark DataFrame operators.

The package loads raw order lines, parses untidy money, percentage and date
text, validates every row into accepted and rejected tables, reports on data
quality, computes dashboard figures, flags anomalies with a distributed
isolation forest, fits a least-squares profit model and keeps results current
with Structured Streaming.  Every function takes and returns DataFrames or
Columns; nothing collects order lines to the driver.
"""

__version__ = "0.1.0"
