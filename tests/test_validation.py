from pyspark.sql import functions as F

from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.validation import split_quality, validate
from ordercraft.schema import ORDER_LINE_COLUMNS, RAW_SCHEMA

# A made-up valid raw line; each case changes only what it names.
VALID = {
    "row_id": "1", "order_id": "ORD-1", "order_date": "01/05/2020", "ship_date": "08-Jan-20",
    "ship_mode": "Standard", "customer_id": "CUST-1", "customer_name": "Ada", "segment": "Consumer",
    "country_region": "United States", "city": "Springfield", "state": "IL", "postal_code": "01234",
    "region": "Central", "product_id": "PROD-1", "category": "Toys", "sub_category": "Kites",
    "product_name": "Deluxe Kite", "sales": "$10.00", "quantity": "2", "discount": "10%", "profit": "$1.00",
}

CASES = [
    ({}, ""),
    ({"segment": None}, ""),
    ({"sales": None, "profit": None, "ship_date": None}, ""),
    ({"order_id": None}, "Missing Order ID"),
    ({"order_date": "2020-01-05"}, "Missing Order Date"),
    ({"segment": "consumer"}, "Invalid Segment: consumer"),
    ({"customer_id": None, "product_id": None, "segment": "VIP"},
     "Missing Customer ID | Missing Product ID | Invalid Segment: VIP"),
]


def _frame(spark, changes):
    rows = [tuple({**VALID, **c}[k] for k in ORDER_LINE_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_rejection_reasons(spark):
    validated = validate(parse_order_lines(_frame(spark, [c for c, _ in CASES])))
    got = [(r["rejection_reasons"], r["is_rejected"]) for r in validated.collect()]
    assert got == [(reason, reason != "") for _, reason in CASES]


def test_null_segment_can_be_refused(spark):
    validated = validate(parse_order_lines(_frame(spark, [{"segment": None}])), allow_null_segment=False)
    assert validated.first()["is_rejected"]


def test_split_covers_every_row_once(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/raw_order_lines.parquet")
    validated = validate(parse_order_lines(raw))
    accepted, rejected = split_quality(validated)
    assert accepted.count() + rejected.count() == raw.count()
    assert accepted.filter(F.col("rejection_reasons") != "").count() == 0
    assert validated.filter(F.col("rejection_reasons").isNull()).count() == 0


def test_parse_keeps_text_columns_untouched(spark):
    raw = _frame(spark, [{"customer_name": "  Zoë ", "postal_code": "00501"}])
    row = parse_order_lines(raw).first()
    assert row["customer_name"] == "  Zoë " and row["postal_code"] == "00501"
    assert dict(parse_order_lines(raw).dtypes)["quantity"] == "int"
