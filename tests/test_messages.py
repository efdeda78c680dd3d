"""Message jobs without a SQL statement, checked row by row in plain Python."""

from __future__ import annotations

import json
import struct

import pytest
from tests.test_protobuf import Employee
from tidewater.plans import shop, streams


def as_float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def test_published_purchases_are_their_rows(spark, tables):
    rows = {r.order_id: r.asDict() for r in spark.read.parquet(f"{tables}/shop_purchases.parquet").collect()}
    messages = shop.run_purchases_publish_json(spark, tables).collect()
    assert len(messages) == len(rows)
    for m in messages:
        order_id = int(bytes(m.key).decode())
        body = json.loads(bytes(m.value).decode())
        want = {k: v for k, v in rows[order_id].items() if v is not None}
        assert set(body) == set(want)
        for k, v in want.items():
            assert (as_float32(body[k]) == v) if k == "price" else body[k] == v


def _canonical(fields):
    msg = Employee()
    for name, value in fields.items():
        if value is None:
            continue
        if name in ("salary", "bonus") and not -(2 ** 31) <= value < 2 ** 31:
            return None
        setattr(msg, name, value)
    return msg.SerializeToString(deterministic=True)


def test_price_updates_end_in_the_final_averages(spark, tables):
    from tidewater.streaming.runner import snapshot

    updates = streams.run_live_average_price_updates(spark, tables)
    final = {r.furniture: r.avg_price for r in streams.run_live_average_price(spark, tables).collect()}
    last = {r.furniture: r.avg_price for r in snapshot(updates, ["furniture"]).collect()}
    assert last.keys() == final.keys()
    for k in final:
        assert last[k] == pytest.approx(final[k]) if final[k] is not None else last[k] is None
