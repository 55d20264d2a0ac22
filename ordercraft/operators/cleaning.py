"""Parse raw order-line text into typed columns, and resolve model columns.

Parsing is one projection of built-in expressions, so Catalyst prunes the
parsers of columns a query never reads and pushes nothing through a UDF.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordercraft.functions import (
    clean_discount,
    clean_money,
    clean_profit,
    clean_quantity,
    parse_decimal,
    parse_order_date,
    parse_ship_date,
    parse_whole_number,
)
from ordercraft.schema import FEATURES, ORDER_LINE_COLUMNS, TARGET


def parse_order_lines(
    raw: DataFrame,
    parens: str = "strip",
    discount_divide: str = "always",
    extra_order_date_formats: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed order lines from all-text ones.

    Returns the 21 order-line columns with ``row_id`` bigint, the two dates as
    dates, ``sales``/``discount``/``profit`` double and ``quantity`` int; text
    columns stay exactly as given.  ``keep`` names extra input columns to carry
    along (for example feed file metadata).  Options select the loss and
    discount conventions; the defaults are the load's standard rules.
    """
    parsed = {
        "row_id": parse_whole_number("row_id"),
        "order_date": parse_order_date("order_date", extra_order_date_formats),
        "ship_date": parse_ship_date("ship_date"),
        "sales": clean_money("sales"),
        "quantity": clean_quantity("quantity"),
        "discount": clean_discount("discount", discount_divide),
        "profit": clean_profit("profit", parens),
    }
    cols = [F.col(c) for c in keep]
    cols += [parsed[c].alias(c) if c in parsed else F.col(c) for c in ORDER_LINE_COLUMNS]
    return raw.select(*cols)


def model_columns(
    names: list[str], features: tuple[str, ...] = FEATURES, target: str = TARGET
) -> dict[str, str]:
    """Which of ``names`` holds each model column, compared ignoring case.

    The first of several spellings counts.  A missing feature is left out with a
    warning; a missing target, or no feature at all, raises ``ValueError``.
    """
    spelled = {name.lower(): name for name in reversed(names)}
    held = {column: spelled[column.lower()] for column in (*features, target) if column.lower() in spelled}
    for feature in features:
        if feature not in held:
            warnings.warn(f"the model goes without {feature!r}: no such column", stacklevel=3)
    if target not in held or len(held) == 1:
        raise ValueError(f"a model needs {target!r} and one of {', '.join(features)}, not just {', '.join(names)}")
    return held


def resolve_columns(df: DataFrame, features: tuple[str, ...] = FEATURES, target: str = TARGET) -> DataFrame:
    """The model's feature and target columns under their canonical names."""
    return df.select(*(F.col(f"`{name}`").alias(c) for c, name in model_columns(df.columns, features, target).items()))


def coerce_features(
    df: DataFrame,
    features: tuple[str, ...] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Make the model's inputs and target double.

    Text columns are parsed (money without ``$`` and commas, profit also
    without parentheses, discount without ``%`` and divided by 100 once,
    quantity with its fraction kept); numeric columns pass unchanged as double,
    so an already parsed discount is not divided again.  Bad values are NULL.
    """
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    text_parsers = {
        "sales": lambda c: clean_money(c),
        "profit": lambda c: clean_money(c, "$,()"),
        "discount": lambda c: clean_discount(c),
        "quantity": lambda c: parse_decimal(c),
    }
    out = {}
    for name in (*features, target):
        if name not in types:
            continue
        dtype = fields[name]
        if isinstance(dtype, StringType):
            parse = text_parsers.get(name, parse_decimal)
            out[name] = parse(F.col(name))
        elif isinstance(dtype, NumericType):
            out[name] = F.col(name).cast("double")
        else:
            raise TypeError(f"column {name!r} has type {dtype.simpleString()}, not text or number")
    return df.withColumns({k: v.alias(k) for k, v in out.items()})


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] = (*FEATURES, TARGET)) -> DataFrame:
    """Rows whose model columns are all present: not NULL and not NaN."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        present = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.filter(cond)
