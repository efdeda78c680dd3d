"""Strict JSON payload decoding against a plain-Python decoder."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.payloads import ORDER_FIELDS, decode_orders, with_json_fields


def _reject_constant(name):
    raise ValueError(name)


def python_decode(text, fields):
    """Plain-Python decoding: one standard JSON object, each field only with its exact JSON type."""
    out = {n: None for n, _ in fields}
    if text is None:
        return out
    try:
        obj = json.loads(text, parse_constant=_reject_constant,
                         object_pairs_hook=lambda pairs: dict(pairs))
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for name, kind in fields:
        v = obj.get(name)
        if kind == "string" and isinstance(v, str):
            out[name] = v
        elif kind == "boolean" and isinstance(v, bool):
            out[name] = v
        elif kind in ("int", "bigint") and isinstance(v, int) and not isinstance(v, bool):
            lim = 2 ** 31 if kind == "int" else 2 ** 63
            out[name] = v if -lim <= v < lim else None
    return out


# Payloads invented for the test, covering the dirty shapes seen on topics.
PAYLOADS = [
    '{"order_id": "a1", "customer_id": 7, "furniture": "Chair", "color": "red", "price": 120, "ts": 1714952097}',
    ' {"order_id": "a2", "price": "1200", "ts": 1}\n',
    '{"order_id": "a3", "price": 1200.5, "customer_id": 1.0}',
    '{"order_id": "a4", "furniture": null, "coupon": {"code": "X"}}',
    '{"order_id": "a5", "customer_id": 99999999999, "price": -5}',
    "{'order_id': 'a6', 'price': 3}",
    '{"order_id": "a7", "price": 3}}',
    '{"order_id": "a8", "customer_id": 4',
    'not-json {"order_id": "a9"',
    '',
    None,
    '[{"order_id": "a10"}]',
    '"just text"',
    '{"Order_ID": "a11", "Price": 5}',
    '{"order_id": "a12", "price": NaN}',
    '{"order_id": "a13"} {"order_id": "a14"}',
    '{"order_id": "caf\\u00e9", "color": 5, "furniture": " Sofa"}',
    '{"order_id": "a15", "price": 1e3, "ts": 9223372036854775807}',
]


def test_orders_decode_like_python(spark):
    rows = [(i, 0, None if p is None else bytearray(p.encode())) for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "offset bigint, partition int, value binary")
    got = {r.offset: r.asDict() for r in decode_orders(df).collect()}
    for i, p in enumerate(PAYLOADS):
        want = python_decode(p, ORDER_FIELDS)
        have = {k: got[i][k] for k in want}
        assert have == want, (p, have, want)


json_scalars = st.one_of(st.none(), st.booleans(), st.integers(-2 ** 40, 2 ** 40),
                         st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from([n for n, _ in ORDER_FIELDS] + ["extra"]), json_scalars,
                                max_size=7), min_size=1, max_size=20),
       st.sampled_from(["", " ", "}", "\n"]))
def test_random_objects_decode_like_python(spark, objs, suffix):
    texts = [json.dumps(o) + suffix for o in objs]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = with_json_fields(df, F.col("t"), ORDER_FIELDS).collect()
    for r in out:
        want = python_decode(r.t, ORDER_FIELDS)
        assert {k: r[k] for k in want} == want, r.t
