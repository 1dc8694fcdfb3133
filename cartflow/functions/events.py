"""Deciding whether an order message can be landed, as column expressions.

A message body must be UTF-8 text holding exactly one JSON object (RFC 8259:
no single quotes, no NaN, no trailing text, not wrapped in an array).  Its
header fields and every item's fields must be present and of the right JSON
type, where JSON null is allowed anywhere.  The body is parsed once into a
VARIANT value; type checks read the variant's own type tags, so a string
``"7"`` is told apart from the number ``7`` and a quoted ``"NaN"`` is not a
number.  Everything stays inside the JVM.

The outcome is the first reason that applies:

* ``bad_encoding``  - the bytes are not valid UTF-8;
* ``malformed``     - not exactly one JSON object, or a present field has the
  wrong type;
* ``missing_field`` - a header key other than ``items`` is absent, ``items``
  is null, or an item lacks one of its six keys;
* null              - the message is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.sources.schemas import ORDER_ITEM

HEADER_STRINGS = ["order_id", "user_name", "user_email", "user_city", "order_date",
                  "ingested_at"]
HEADER_INTEGERS = ["user_id"]
HEADER_NUMBERS = ["total_amount_usd", "total_amount_inr", "currency_rate_usd_inr"]
ITEM_STRINGS = ["product_title", "category"]
ITEM_INTEGERS = ["product_id", "quantity"]
ITEM_NUMBERS = ["unit_price_usd", "total_price_usd"]

_TYPES = {
    "string": "{} IN ('STRING', 'VOID')",
    "integer": "{} IN ('BIGINT', 'VOID')",
    "number": "split_part({}, '(', 1) IN ('BIGINT', 'DOUBLE', 'FLOAT', 'DECIMAL', 'VOID')",
}


def _fields_ok(value: str, strings: list[str], integers: list[str], numbers: list[str]) -> str:
    """SQL: false if a field has a wrong JSON type, else null if one is missing, else true.

    ``value`` is the SQL of a field's variant, with ``{}`` for its key.  The
    type of a missing field is null, and AND does the rest, so each field is
    looked up once.
    """
    kinds = {"string": strings, "integer": integers, "number": numbers}
    return " AND ".join(_TYPES[kind].format(f"schema_of_variant({value.format(key)})")
                        for kind, keys in kinds.items() for key in keys)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-element ``inline`` so each is evaluated once.

    A filter on a column added by a plain projection is pushed below it with
    the column's expression substituted, so a filter and a later projection
    would each parse the body.  Filters are not pushed below a generator's
    output, which makes it a barrier for these expensive columns.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select(*df.columns, F.inline(packed))


def with_parsed(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``_text`` (the body if it is valid UTF-8) and ``v`` (its parsed variant)."""
    text = F.col(data).cast("string")
    utf8 = F.when(F.is_valid_utf8(text), text)
    return computed_once(messages, _text=utf8, v=F.try_parse_json(utf8))


def with_reason(messages: DataFrame, data: str = "data") -> DataFrame:
    """Parse message bodies and add ``reason`` (null when the message can land)."""
    return computed_once(with_parsed(messages, data), reason=reason())


def one_object(brackets: str = "{}") -> Column:
    """Whether a message is exactly one JSON object (or array, by its brackets); needs ``with_parsed`` columns."""
    text, blank = F.col("_text"), F.lit(" \t\n\r")
    return (F.col("v").isNotNull() & F.ltrim(text, blank).startswith(brackets[0]) & F.rtrim(text, blank).endswith(brackets[1])
            & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
            # Text that closes the array early has one element here as well.
            & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))


def reason(whole: Column | None = None) -> Column:
    """Why a parsed message cannot land, or null; needs ``with_parsed`` columns.

    ``whole`` says whether ``v`` is one object; by default the text decides.
    """
    header_ok = _fields_ok("try_variant_get(v, '$.{}', 'variant')", HEADER_STRINGS, HEADER_INTEGERS, HEADER_NUMBERS)
    item_ok = _fields_ok("e['{}']", ITEM_STRINGS, ITEM_INTEGERS, ITEM_NUMBERS)
    items = "try_variant_get(v, '$.items', 'variant')"
    # Absent items are fine, null ones are missing, and anything else but an array counts as a wrong item.
    no_array = f"CASE WHEN {items} IS NULL THEN array() WHEN NOT is_variant_null({items}) THEN array(NULL) END"
    items_ok = (f"forall(coalesce(try_variant_get(v, '$.items', 'array<map<string, variant>>'), {no_array}), "
                f"e -> e IS NOT NULL AND {item_ok})")
    fields_ok = F.expr(f"{header_ok} AND {items_ok}")

    return (F.when(F.col("_text").isNull(), F.lit("bad_encoding"))
            .when(~F.coalesce(one_object() if whole is None else whole, F.lit(False)), F.lit("malformed"))
            # Picked by number, as each further condition would check all fields again.
            .otherwise(F.elt(F.coalesce(fields_ok.cast("int"), F.lit(2)) + 1,
                             F.lit("malformed"), F.lit(None).cast("string"), F.lit("missing_field"))))


def header_columns(v: str = "v") -> list[Column]:
    """The event's header values, typed as the orders table stores them."""
    cols = [F.expr(f"try_variant_get({v}, '$.order_id', 'string')").alias("order_id"),
            F.expr(f"try_variant_get({v}, '$.user_id', 'bigint')").alias("user_id")]
    for key in ["user_name", "user_email", "user_city", "order_date"]:
        cols.append(F.expr(f"try_variant_get({v}, '$.{key}', 'string')").alias(key))
    for key in HEADER_NUMBERS:
        cols.append(F.expr(f"try_variant_get({v}, '$.{key}', 'double')").alias(key))
    cols.append(F.expr(f"try_variant_get({v}, '$.ingested_at', 'string')").alias("ingested_at"))
    return cols


def items_column(v: str = "v") -> Column:
    """The event's items as an array of typed structs (null when absent)."""
    return F.expr(f"try_variant_get({v}, '$.items', 'array<{ORDER_ITEM.simpleString()}>')")
