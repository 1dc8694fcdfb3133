"""Generated message bodies: the Spark classification equals the plain-Python statement."""

import datetime as dt
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from cartflow.operators import ingest
from plain_python import HEADER, ITEM, classify

# Values of every JSON type, so any field can receive a wrong type.
ANY = st.one_of(st.none(), st.booleans(), st.integers(-2**70, 2**70),
                st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=6),
                st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.text(max_size=2), st.integers(), max_size=1))
GOOD = {"s": st.text(max_size=8), "i": st.integers(-10**6, 10**6),
        "n": st.one_of(st.integers(0, 10**6), st.floats(0, 1e6, allow_nan=False))}


def _fields(spec):
    return st.fixed_dictionaries({k: st.one_of(GOOD[kind], st.none()) for k, kind in spec.items()})


@st.composite
def bodies(draw):
    items = draw(st.lists(_fields(ITEM), max_size=3))
    event = draw(_fields(HEADER))
    event["items"] = items
    for _ in range(draw(st.integers(0, 2))):
        mutation = draw(st.sampled_from(["drop", "retype", "item_drop", "item_retype", "null_items",
                                         "extra"]))
        if mutation == "drop":
            event.pop(draw(st.sampled_from(sorted(event))), None)
        elif mutation == "retype":
            event[draw(st.sampled_from(sorted(HEADER)))] = draw(ANY)
        elif (mutation in ("item_drop", "item_retype") and isinstance(event.get("items"), list)
              and event["items"] and isinstance(event["items"][0], dict)):
            item = event["items"][0]
            key = draw(st.sampled_from(sorted(ITEM)))
            if mutation == "item_drop":
                item.pop(key, None)
            else:
                item[key] = draw(ANY)
        elif mutation == "null_items":
            event["items"] = draw(st.sampled_from([None, {}, "x", [1]]))
        elif mutation == "extra":
            event["extra"] = draw(ANY)
    text = json.dumps(event, ensure_ascii=draw(st.booleans()))
    tail = draw(st.sampled_from(["", " ", "\n", " x", "]", "{}"]))
    if draw(st.booleans()) and text.endswith("}"):
        text = text[:-1] + ', "user_id": ' + json.dumps(draw(ANY)) + "}"
    if draw(st.integers(0, 9)) == 0:
        text = "[" + text + "]"
    return (text + tail).encode("utf-8")


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(st.lists(bodies(), min_size=20, max_size=60))
def test_generated_bodies(spark, batch):
    rows = [(str(i), dt.datetime(2024, 1, 1), b) for i, b in enumerate(batch)]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary")
    got = {r.message_id: r.reason for r in ingest.reject_malformed_messages(df).collect()}
    want = {str(i): classify(b)[0] for i, b in enumerate(batch)}
    assert got == {k: v for k, v in want.items() if v}
