"""Column -> Column building blocks; every one is a Spark built-in expression."""

from ordercraft.functions.parsing import (
    clean_discount,
    clean_money,
    clean_profit,
    clean_quantity,
    parse_decimal,
    parse_iso_date,
    parse_order_date,
    parse_ship_date,
    parse_whole_number,
)
from ordercraft.functions.display import format_money, format_percent
from ordercraft.functions.measures import (
    first_by,
    month_key,
    merged_money,
    money_partials,
    money_sum,
    nan_to_null,
    null_last_key,
    ratio_or_zero,
    zero_if_null,
)

__all__ = [
    "format_money",
    "format_percent",
    "first_by",
    "clean_discount",
    "clean_money",
    "clean_profit",
    "clean_quantity",
    "parse_decimal",
    "parse_iso_date",
    "parse_order_date",
    "parse_ship_date",
    "parse_whole_number",
    "month_key",
    "merged_money",
    "money_partials",
    "money_sum",
    "nan_to_null",
    "null_last_key",
    "ratio_or_zero",
    "zero_if_null",
]
