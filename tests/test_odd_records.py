"""One odd record among good ones: none may stop a job or change the others."""

from __future__ import annotations

import datetime
import os

import pytest

from tests.test_streaming import fresh, write_topic_file
from tidewater.functions.payloads import decode_orders
from tidewater.functions.protobuf import WireError, decode_message
from tidewater.plans import retail
from tidewater.sources import files
from tidewater.sources.topics import TOPIC_SCHEMA, stream_stored_topic
from tidewater.streaming import activity as act
from tidewater.streaming import topics as st
from tidewater.streaming import words

LINES = ", ".join(f"{c} string" for c in retail.RETAIL_COLUMNS)


def line(quantity, price):
    return ("1", "A", None, quantity, "3/7/2023 9:05", price, "7", "Peru")


def test_prices_are_summed_exactly(spark):
    total = lambda *rows: retail.revenue_by_country(spark.createDataFrame([line(*r) for r in rows], LINES)).first().revenue
    assert total(("1000000", "0.0000004")) == pytest.approx(0.4, abs=1e-15)
    assert total(("2", "1234567890123.5"), ("-1", "-.25"), ("1", "5.")) == 2469135780252.25
    assert total(("1234567890123456789", "1")) == 1234567890123456789.0
    assert total(("1" * 30, "1")) == float("1" * 30)


def test_csv_keeps_every_text(spark):
    rows = [('1', '', None, ' 2 ', 'a"b', 'x,y', 'back\\slash', 'é\nline'), (None, None, None, None, None, None, None, '')]
    path = fresh("csv") + "/lines"
    files.write_csv(spark.createDataFrame(rows, LINES), path)
    assert sorted(map(tuple, retail.query_csv(spark, path).collect()), key=str) == sorted(rows, key=str)
    assert retail.query_csv(spark, path, "SELECT COUNTRY FROM v WHERE stockcode = ''", "v").collect()[0][0] == "é\nline"


def test_nested_groups_are_malformed():
    with pytest.raises(WireError):
        decode_message(b"\x53" * 5000)


def test_repeated_member_takes_its_last_value(spark):
    sent = spark.createDataFrame([(0, 1, bytearray(b'{"price": 1, "price": 2}')), (0, 2, bytearray(b'{"price": 3}'))],
                                 "partition int, offset long, value binary")
    assert {r.offset: r.price for r in decode_orders(sent).collect()} == {1: 2, 2: 3}


def test_order_time_out_of_range_has_no_hour(spark):
    topic, out = fresh("hours"), fresh("hours-out")
    write_topic_file(topic, 0, [{"ts": 1714989600, "price": 5}, {"ts": 1714989600000000000, "price": 7}])
    got = st.run_complete(st.hourly_revenue(stream_stored_topic(spark, topic)), f"{out}/o", f"{out}/c").collect()
    assert [(r.window_start, r.orders, r.revenue) for r in got] == [(datetime.datetime(2024, 5, 6, 10), 1, 5)]


def test_topic_file_and_folder_give_the_same_stream(spark):
    root = fresh("stored")
    os.makedirs(f"{root}/many.parquet")
    for n in range(3):
        write_topic_file(f"{root}/many.parquet", n, [{"furniture": "Desk", "price": n}])
    spark.read.parquet(f"{root}/many.parquet").toPandas().to_parquet(f"{root}/one.parquet", coerce_timestamps="us")
    for name in ("many", "one"):
        stream = stream_stored_topic(spark, f"{root}/{name}.parquet")
        table = st.maintain(st.average_price(stream), ["furniture"], f"{root}/{name}-log", f"{root}/{name}-state")
        assert [tuple(r) for r in table.collect()] == [("Desk", 1.0)]


def test_streams_without_input_have_no_rows(spark):
    landing, out = fresh("nothing"), fresh("nothing-out")
    readings = lambda: act.reading_stream(spark, landing)
    messages = lambda: spark.readStream.schema(TOPIC_SCHEMA).parquet(landing)
    results = [
        act.run_append(act.distinct_index(readings()), f"{out}/1", f"{out}/c1"),
        act.run_complete(act.window_counts(readings()), f"{out}/2", f"{out}/c2"),
        act.run_update(act.running_count_by_label(readings()), f"{out}/3", f"{out}/c3"),
        st.run_appended(st.typed_stream(messages()), f"{out}/4", f"{out}/c4"),
        st.maintain(st.latest_by_offset(messages()), ["emp_id"], f"{out}/5", f"{out}/c5"),
        words.running_word_count(spark, landing, f"{out}/6", f"{out}/c6"),
        words.word_count_per_batch(spark, landing, f"{out}/7", f"{out}/c7"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
