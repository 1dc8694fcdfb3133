"""Repairs of order messages whose meaning is clear although they break the format.

* an array that holds exactly one object stands for that object;
* a user id, product id or quantity written as a string of digits is that number;
* an absent user name, e-mail address or city is "", as for unknown users;
* null items are an empty list.

Nothing else is changed.  The repaired event has to pass the same checks as
any other message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import events

BLANK_WHEN_ABSENT = ["user_name", "user_email", "user_city"]


def _object(value: str) -> str:
    return f"try_variant_get({value}, '$', 'map<string, variant>')"


def _array(value: str) -> str:
    return f"try_variant_get({value}, '$', 'array<variant>')"


def _number(value: str) -> str:
    """SQL: the integer that a string of digits states; any other value, or one too large, as it is."""
    text = f"try_variant_get({value}, '$', 'string')"
    digits = f"schema_of_variant({value}) = 'STRING' AND {text} != '' AND translate({text}, '0123456789', '') = ''"
    return f"CASE WHEN {digits} THEN coalesce(CAST(try_cast({text} AS bigint) AS variant), {value}) ELSE {value} END"


def _event(value: str) -> str:
    """SQL: the object with its repairable fields put right."""
    item = (f"CASE WHEN {_object('e')} IS NULL THEN e ELSE to_variant_object(transform_values({_object('e')}, "
            f"(k, x) -> CASE WHEN k IN ('product_id', 'quantity') THEN {_number('x')} ELSE x END)) END")
    fields = (f"transform_values({_object(value)}, (k, x) -> CASE WHEN k = 'user_id' THEN {_number('x')} "
              f"WHEN k = 'items' AND is_variant_null(x) THEN parse_json('[]') "
              f"WHEN k = 'items' AND {_array('x')} IS NOT NULL THEN to_variant_object(transform({_array('x')}, e -> {item})) "
              f"ELSE x END)")
    blanks = ", ".join(f"'{k}', CAST('' AS variant)" for k in BLANK_WHEN_ABSENT)
    absent = f"map_filter(map({blanks}), (k, x) -> NOT map_contains_key({_object(value)}, k))"
    return f"to_variant_object(map_concat({fields}, {absent}))"


def with_repairs(rejected: DataFrame) -> DataFrame:
    """Rejected messages (with their ``reason``) plus ``repaired`` and, where it is true, the event as ``v``."""
    columns = rejected.columns
    parsed = events.with_parsed(rejected)
    only = F.expr(f"CASE WHEN size({_array('v')}) = 1 THEN {_array('v')}[0] END")
    found = events.computed_once(parsed, _found=F.when(events.one_object(), F.col("v")).when(events.one_object("[]"), only))
    fixed = events.computed_once(found.drop("v"), v=F.expr(f"CASE WHEN {_object('_found')} IS NOT NULL THEN {_event('_found')} END"))
    checked = events.computed_once(fixed, repaired=events.reason(F.col("v").isNotNull()).isNull())
    return checked.select(*columns, "repaired", F.when(F.col("repaired"), F.col("v")).alias("v"))
