"""Column names, types and fixed vocabularies of the order-line data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 order-line columns in file order, in snake case.
ORDER_LINE_COLUMNS: tuple[str, ...] = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country_region",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# Types after parsing; every other column stays a string.
_TYPED = {
    "row_id": T.LongType(),
    "order_date": T.DateType(),
    "ship_date": T.DateType(),
    "sales": T.DoubleType(),
    "quantity": T.IntegerType(),
    "discount": T.DoubleType(),
    "profit": T.DoubleType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_LINE_COLUMNS])
TYPED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPED.get(c, T.StringType()), True) for c in ORDER_LINE_COLUMNS]
)

# Segments a valid row may carry (NULL also passes).
ALLOWED_SEGMENTS: tuple[str, ...] = ("Consumer", "Corporate", "Home Office")

# Rejection reasons in the order they are joined.
REASON_MISSING_ORDER_ID = "Missing Order ID"
REASON_MISSING_CUSTOMER_ID = "Missing Customer ID"
REASON_MISSING_ORDER_DATE = "Missing Order Date"
REASON_MISSING_PRODUCT_ID = "Missing Product ID"
REASON_INVALID_SEGMENT = "Invalid Segment"
REASON_SEPARATOR = " | "

# Model inputs and target.
FEATURES: tuple[str, ...] = ("sales", "quantity", "discount")
TARGET = "profit"

# Table names the load and model jobs replace.
ACCEPTED_TABLE = "sales_data"
REJECTED_TABLE = "sales_data_rejected"
BREAKDOWN_TABLE = "sales_data_rejection_reasons"
PREDICTIONS_TABLE = "sales_with_predictions"
# Headline figures per dashboard selection.
CUBE_TABLE = "dashboard_cube"
