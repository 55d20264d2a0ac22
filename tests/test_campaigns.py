"""Purchases by the profile that held on the day of the order."""

import datetime as dt

from ordercraft.operators.campaigns import campaign_sales

LINE = "customer_id string, order_date date, sales double, profit double, valid_from string"
PROFILE = "customer_id string, updated_at timestamp, gender string, age int, newsletter boolean, voucher boolean"


def test_later_changes_do_not_affect_earlier_orders(spark):
    day, at = lambda d: dt.date(2026, 1, d), lambda d, h=0: dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc)
    lines = [("a", day(d), 10.0, 1.0, "x") for d in (1, 5, 9, 9)] + [("b", day(9), float("nan"), None, "x"), ("c", day(9), 5.0, 5.0, "x")]
    profiles = [
        ("a", at(5, 23), "F", 30, True, False), ("a", at(5, 1), "F", 30, False, False), ("a", at(9), None, 30, True, None),
        ("a", at(9), "F", None, False, None), ("b", at(2), None, None, None, True), ("d", at(1), None, None, True, True),
    ]
    profiles += profiles[:2]
    got = campaign_sales(spark.createDataFrame(lines, LINE), spark.createDataFrame(profiles, PROFILE))
    assert {tuple(r) for r in got.collect()} == {
        (False, None, None, 2, 2, 15.0, 6.0, 7.5), (True, True, False, 1, 1, 10.0, 1.0, 10.0),
        (True, False, None, 1, 2, 20.0, 2.0, 20.0), (True, None, True, 1, 1, 0.0, 0.0, 0.0),
    }
