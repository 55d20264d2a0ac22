"""Row validation: every row gets the reasons it fails, then rows are split.

Rules are plain expressions, so validation fuses with parsing into one
projection and runs unchanged inside a streaming plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.schema import (
    ALLOWED_SEGMENTS,
    REASON_INVALID_SEGMENT,
    REASON_MISSING_CUSTOMER_ID,
    REASON_MISSING_ORDER_DATE,
    REASON_MISSING_ORDER_ID,
    REASON_MISSING_PRODUCT_ID,
    REASON_SEPARATOR,
)

# Required columns and the reason given when each is NULL, in reporting order.
REQUIRED_RULES: tuple[tuple[str, str], ...] = (
    ("order_id", REASON_MISSING_ORDER_ID),
    ("customer_id", REASON_MISSING_CUSTOMER_ID),
    ("order_date", REASON_MISSING_ORDER_DATE),
    ("product_id", REASON_MISSING_PRODUCT_ID),
)


def rule_required(column: str, reason: str) -> Column:
    """The reason when ``column`` is NULL, else NULL."""
    return F.when(F.col(column).isNull(), F.lit(reason))


def segment_is_invalid(
    column: str = "segment",
    allowed: tuple[str, ...] = ALLOWED_SEGMENTS,
    allow_null: bool = True,
) -> Column:
    """True when the value is not exactly one of ``allowed`` (never NULL)."""
    col = F.col(column)
    bad = col.isNotNull() & ~col.isin(*allowed)
    if not allow_null:
        bad = bad | col.isNull()
    return bad


def rule_allowed_values(
    column: str = "segment",
    allowed: tuple[str, ...] = ALLOWED_SEGMENTS,
    prefix: str = REASON_INVALID_SEGMENT,
    allow_null: bool = True,
) -> Column:
    """``'<prefix>: <value>'`` when the value is not allowed, else NULL."""
    return F.when(
        segment_is_invalid(column, allowed, allow_null),
        F.concat_ws("", F.lit(prefix + ": "), F.col(column)),
    )


def rule_columns(allow_null_segment: bool = True) -> list[Column]:
    """All rule expressions in reporting order."""
    rules = [rule_required(c, r) for c, r in REQUIRED_RULES]
    rules.append(rule_allowed_values(allow_null=allow_null_segment))
    return rules


def rejection_reasons(allow_null_segment: bool = True) -> Column:
    """Failed reasons joined by ``' | '`` in rule order; empty when none failed."""
    return F.concat_ws(REASON_SEPARATOR, *rule_columns(allow_null_segment))


def validate(typed: DataFrame, allow_null_segment: bool = True) -> DataFrame:
    """Add ``rejection_reasons`` (string, never NULL) and ``is_rejected`` (boolean)."""
    return typed.withColumn(
        "rejection_reasons", rejection_reasons(allow_null_segment)
    ).withColumn("is_rejected", F.col("rejection_reasons") != F.lit(""))


def split_quality(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): every validated row lands in exactly one of them."""
    return (
        validated.filter(~F.col("is_rejected")),
        validated.filter(F.col("is_rejected")),
    )


def rule_failures() -> dict[str, Column]:
    """One boolean per rule, keyed by rule name; all invalid segments share one key."""
    out = {reason: F.col(c).isNull() for c, reason in REQUIRED_RULES}
    out[REASON_INVALID_SEGMENT] = segment_is_invalid()
    return out
