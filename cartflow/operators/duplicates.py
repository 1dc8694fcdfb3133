"""Customers who signed up more than once with slightly different details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.operators import components

NAME_EDITS, PHONE_EDITS = 2, 1
LARGE_BLOCK = 50  # details per phone spelling above which names are blocked too


def _phone_keys(phone: Column) -> Column:
    """The phone and all its spellings without one character: two phones one edit apart share one of them."""
    return F.array_distinct(F.concat(F.array(phone), F.transform(F.sequence(F.lit(1), F.length(phone)), lambda i: F.concat(
        F.substring(phone, F.lit(1), i - 1), F.substring(phone, i + 1, F.length(phone))))))


def _part(name: Column, length: Column, i: int, shift: Column | int = 0) -> Column:
    """(length, part number, text) of one of the parts that a name of such a length is cut into."""
    parts = NAME_EDITS + 1
    start, end = F.floor(length * i / parts).cast("int"), F.floor(length * (i + 1) / parts).cast("int")
    at = start + shift + 1
    return F.when((at >= 1) & (at + end - start - 1 <= F.length(name)), F.struct(
        length.alias("length"), F.lit(i).alias("part"), F.substring(name, at, end - start).alias("text")))


def _own_parts(name: Column) -> Column:
    return F.array(*[_part(name, F.length(name), i) for i in range(NAME_EDITS + 1)])


def _matching_parts(name: Column) -> Column:
    """Every part that a name at most so many edits away can have in common with this one.

    The edits can touch all parts of the other name but one, and move that one
    by no more places than there are edits.
    """
    near = range(-NAME_EDITS, NAME_EDITS + 1)
    return F.array_distinct(F.array_compact(F.array(*[
        _part(name, F.length(name) + longer, i, F.lit(shift)) for longer in near for i in range(NAME_EDITS + 1) for shift in near])))


def merge_duplicate_customers(accounts: DataFrame) -> DataFrame:
    """One row per account (account, customer, accounts): the customer is the least of all linked accounts.

    ``accounts`` has account, user_name and phone.  Names may differ by two
    edits and phones by one; an account without a name or phone matches none.
    Accounts with the same details are linked to one of them first.  The rest
    is compared only where phones share a spelling, and where very many do,
    only names that share a part; no match is lost by that.
    """
    known = accounts.where((F.col("user_name") != "") & (F.col("phone") != ""))
    details = known.groupBy("user_name", "phone").agg(F.min("account").alias("node"))
    keyed = details.select("node", "user_name", "phone", F.explode(_phone_keys(F.col("phone"))).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(f"n > {LARGE_BLOCK}").select("key", F.lit(True).alias("large"))
    keyed = keyed.join(large, "key", "left")
    no_part = F.array(F.lit(None).cast(_struct()))
    name = F.col("user_name")
    left = keyed.select("node", "user_name", "phone", "key", F.explode(F.when(F.col("large"), _own_parts(name)).otherwise(no_part)).alias("part"))
    right = keyed.select(*[F.col(c).alias(f"_{c}") for c in ("node", "user_name", "phone", "key")],
                         F.explode(F.when(F.col("large"), _matching_parts(name)).otherwise(no_part)).alias("_part"))
    close = ((F.levenshtein("user_name", "_user_name", NAME_EDITS) >= 0) & (F.levenshtein("phone", "_phone", PHONE_EDITS) >= 0))
    pairs = left.join(right, (F.col("key") == F.col("_key")) & F.col("part").eqNullSafe(F.col("_part")) & (F.col("node") != F.col("_node")) & close)
    found = components.components(pairs.select(F.col("node").alias("a"), F.col("_node").alias("b")).distinct())
    groups = details.join(found, "node", "left").select("user_name", "phone", F.coalesce("component", "node").alias("customer"))
    named = accounts.join(groups, ["user_name", "phone"], "left").select("account", F.coalesce("customer", "account").alias("customer"))
    sizes = named.groupBy("customer").agg(F.count("*").alias("accounts"))
    return named.join(sizes, "customer").select("account", "customer", "accounts")


def _struct() -> str:
    return "struct<length:int,part:int,text:string>"
