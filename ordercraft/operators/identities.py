"""Which customer IDs belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.components import connected_components
from ordercraft.sources.scratch import staged


def _plain(c: Column | str) -> Column:
    """Lower-case text with single spaces and none at its ends; blank text is NULL."""
    text = F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.when(text != "", text)


def _postal_area(c: Column | str) -> Column:
    """The part before any hyphen with its leading zeros, so that ZIP and ZIP+4 agree."""
    code = _plain(F.substring_index(c, "-", 1))
    return F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code)


def _spellings(name: Column) -> Column:
    """(form, binds): the name itself, then the name with each character taken out, and replaced by a mark.

    Two names are one replaced character apart when they share a marked form, and one added
    character apart when the shorter is a form of the longer.  ``binds`` is false for forms
    that prove nothing unless some name reads like that.  Forms are 16-byte digests, so that
    a very long name stays small.
    """
    def digest(text: Column) -> Column:
        return F.unhex(F.md5(text.cast("binary")))

    def without(mark: str) -> Column:
        # no name holds a line break: white space has become single spaces
        return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
            digest(F.concat(F.substring(name, F.lit(1), i - 1), F.lit(mark), F.substring(name, i + 1, F.length(name)))).alias("form"),
            F.lit(mark != "").alias("binds"),
        ))

    return F.concat(F.array(F.struct(digest(name).alias("form"), F.lit(True).alias("binds"))), without(""), without("\n"))


def customer_identities(*sources: DataFrame) -> DataFrame:
    """Every customer ID as written, with its person's smallest ID and number of IDs.

    IDs belong together if they differ in case and outer spaces only, or if rows of both
    have the same postal code and names at most one edit apart; chains count.  Rows with a
    NULL or blank ID are left out, and a NULL or blank name or postal code matches nothing.

    Names meet through the forms they share, never pair by pair: one form is shared by at
    most as many names as there are characters to put in one place.
    """
    rows = [
        s.select("customer_id", _plain("customer_id").alias("id"), _plain("customer_name").alias("name"), _postal_area("postal_code").alias("area"))
        .where("id is not null").distinct()
        for s in sources
    ]
    known = staged(reduce(DataFrame.unionByName, rows).distinct(), "customer-names")

    named = known.where("name is not null and area is not null").select("area", "name", "id").distinct()
    holders = named.groupBy("area", "name").agg(F.min("id").alias("holder"))
    same_name = named.join(holders, ["area", "name"]).select(F.col("id").alias("a"), F.col("holder").alias("b"))
    shared = (
        holders.select("area", "holder", F.inline(_spellings(F.col("name"))))
        .groupBy("area", "form").agg(F.collect_set("holder").alias("holders"), F.max("binds").alias("binds"))
        .where("binds and size(holders) > 1")
    )
    near_name = shared.select(F.explode("holders").alias("a"), F.array_min("holders").alias("b"))
    people = connected_components(same_name.unionByName(near_name)).withColumnRenamed("node", "id")

    ids = known.select("customer_id", "id").distinct().join(people, "id", "left").select(
        "customer_id", F.coalesce("component", "id").alias("person")
    )
    sizes = ids.groupBy("person").agg(F.min("customer_id").alias("person_id"), F.count("*").alias("ids"))
    return ids.join(sizes, "person").select("customer_id", "person_id", "ids")
