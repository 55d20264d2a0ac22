"""Customer IDs joined to persons, against a comparison of every two rows."""

import itertools
import random
import unicodedata

from ordercraft.jobs import customer_identities as job, table
from ordercraft.operators.identities import customer_identities

ROW = "customer_id string, customer_name string, postal_code string"


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(text):
    return " ".join((text or "").lower().split())


def persons(rows):
    """Smallest ID and number of IDs per ID, by comparing all rows of each postal code."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    areas = {}
    for customer, name, postal in rows:
        if plain(customer):
            parent[root(customer)] = root(("id", plain(customer)))
            area = plain((postal or "").split("-")[0])
            if plain(name) and area:
                areas.setdefault(area.rjust(5, "0"), set()).add((plain(name), plain(customer)))
    for people in areas.values():
        for (a, x), (b, y) in itertools.combinations(people, 2):
            if one_edit_apart(a, b):
                parent[root(("id", x))] = root(("id", y))
    groups = {}
    for customer in {r[0] for r in rows if plain(r[0])}:
        groups.setdefault(root(customer), []).append(customer)
    return {(c, min(ids), len(ids)) for ids in groups.values() for c in ids}


def test_names_one_edit_apart_meet(spark):
    draw = random.Random(5)
    names = ["".join(draw.choices("abé ", k=draw.randint(0, 5))) for _ in range(150)] + [None, "x" * 3000, "x" * 3001, "x" * 3003]
    rows = [(f"{draw.choice(' Cc')}{i % 170}", name, draw.choice(["1", "00001", "1-22", "2", " ", None, "123456"])) for i, name in enumerate(names * 2)]
    rows += [(None, "aa", "1"), ("  ", "aa", "1")] + rows[:9]
    df = spark.createDataFrame(rows, ROW)
    got = customer_identities(df.limit(80), df).collect()
    assert len(got) == len({r.customer_id for r in got})
    assert {tuple(r) for r in got} == persons(rows)
    assert customer_identities(df.limit(0)).count() == 0


def test_all_three_tables(spark, odd_dir):
    rows = [
        tuple(r) for name in ("raw_order_lines", "warehouse_lines", "feed_rows")
        for r in table(spark, odd_dir, name).select("customer_id", "customer_name", "postal_code").distinct().collect()
    ]
    assert all(unicodedata.is_normalized("NFC", r[1] or "") for r in rows)
    assert {tuple(r) for r in job(spark, odd_dir).collect()} == persons(rows)
