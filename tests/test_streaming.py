"""Streaming queries over small landed files, checked against brute-force answers."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tidewater.streaming import activity as act
from tidewater.streaming import topics as st
from tidewater.streaming import words as sw
from tidewater.streaming.runner import drain, read_batches, read_latest_batch, to_batch_folders
from tidewater.sources.topics import stream_stored_topic

MINUTE_NS = 60 * 1_000_000_000
BASE_NS = 1_709_510_400 * 1_000_000_000  # 2024-03-04 00:00 UTC


def fresh(name):
    return tempfile.mkdtemp(prefix=f"tidewater-{name}-")


def land_json(folder, batches, column="arrival_file"):
    """Write each batch of dict rows as one JSON-lines file, oldest first."""
    stamp = time.time() - 1000
    for n, rows in enumerate(batches):
        sub = os.path.join(folder, f"{column}={n}")
        os.makedirs(sub, exist_ok=True)
        path = os.path.join(sub, "part-0.json")
        with open(path, "w") as fh:
            for r in rows:
                fh.write(json.dumps(r) + "\n")
        os.utime(path, (stamp + n, stamp + n))


def reading(index, minute, user="a", gt="walk"):
    return {"Index": index, "Arrival_Time": 0, "Creation_Time": BASE_NS + int(minute * MINUTE_NS),
            "x": 0.1, "y": 0.2, "z": 0.3, "User": user, "Model": "m", "Device": "m_1", "gt": gt}


def brute_closed_windows(batches, delay_min=30):
    """Sliding 10/5-minute counts with late rows dropped per batch, closed windows only."""
    counts, wm, seen_max = {}, None, None
    for rows in batches:
        for r in rows:
            t = ((r["Creation_Time"] - BASE_NS) // 1000) / 60e6
            start = (t // 5) * 5
            for s in (start, start - 5):
                if wm is None or s + 10 > wm:
                    counts[s] = counts.get(s, 0) + 1
        m = max((((r["Creation_Time"] - BASE_NS) // 1000) // 1000) / 60e3 for r in rows)
        seen_max = m if seen_max is None else max(seen_max, m)
        wm = seen_max - delay_min
    final = seen_max - delay_min
    return {s: c for s, c in counts.items() if s + 10 <= final}


def test_closed_windows_drop_late_rows(spark):
    batches = [
        [reading(0, 1), reading(1, 2), reading(2, 14)],
        [reading(3, 50), reading(4, 51)],
        [reading(5, 3), reading(6, 16), reading(7, 49)],   # 3 and 16 are behind the watermark
        [reading(8, 120)],
    ]
    landing = fresh("closed")
    land_json(landing, batches)
    stream = act.reading_stream(spark, landing, files_per_trigger=1)
    counts = act.window_counts(stream, "10 minutes", "5 minutes", watermark="30 minutes")
    out = fresh("closed-out")
    got = act.run_append(counts, f"{out}/o", f"{out}/c").collect()
    epoch = datetime.datetime(2024, 3, 4)
    have = {(r.window_start - epoch).total_seconds() / 60: r["count"] for r in got}
    assert have == brute_closed_windows(batches)


def test_dedup_drops_repeats_and_late_rows(spark):
    batches = [
        [reading(0, 10, "a"), reading(0, 10, "a"), reading(1, 10, "b")],
        [reading(2, 20, "a"), reading(0, 10, "a")],             # repeat of an earlier pair
        [reading(3, 5, "b"), reading(4, 19.9, "a")],            # both at or behind the watermark
    ]
    landing = fresh("dedup")
    land_json(landing, batches)
    stream = act.reading_stream(spark, landing, files_per_trigger=1)
    out = fresh("dedup-out")
    got = {r.User: r["count"] for r in act.run_complete(act.dedup_user_counts(stream), f"{out}/o", f"{out}/c").collect()}
    assert got == {"a": 2, "b": 1}


def test_late_rows_do_not_depend_on_the_files_of_a_batch(spark):
    batches = [
        [reading(0, 10, "a"), reading(1, 14, "b")],
        [reading(2, 50, "a"), reading(0, 10, "a")],             # a repeat, late by now
        [reading(3, 3, "b"), reading(4, 16, "c"), reading(5, 49.99, "a")],
        [reading(6, 120, "a")],
    ]
    landing, out = fresh("together"), fresh("together-out")
    land_json(landing, batches)

    def stream(delay):
        readings = act.reading_stream(spark, landing, act.LANDED_SCHEMA, files_per_trigger=3)
        return act.with_late_limit(readings, act.late_limits(spark, landing, delay))

    users = act.run_complete(act.dedup_user_counts(stream("5 seconds")), f"{out}/u", f"{out}/cu").collect()
    assert {r.User: r["count"] for r in users} == {"a": 4, "b": 1}
    counts = act.window_counts(stream("30 minutes"), "10 minutes", "5 minutes", watermark="30 minutes")
    closed = act.run_append(counts, f"{out}/w", f"{out}/cw").collect()
    epoch = datetime.datetime(2024, 3, 4)
    assert {(r.window_start - epoch).total_seconds() / 60: r["count"] for r in closed} == brute_closed_windows(batches)


def test_restart_from_checkpoint_keeps_state(spark):
    landing, out = fresh("resume"), fresh("resume-out")
    first = [[reading(i, i) for i in range(5)], [reading(10 + i, 12 + i) for i in range(3)]]
    land_json(landing, first)

    def run():
        stream = act.reading_stream(spark, landing, files_per_trigger=1)
        drain(to_batch_folders(act.window_counts(stream, "10 minutes"), f"{out}/o", "complete"), f"{out}/c")

    run()
    later = os.path.join(landing, "arrival_file=2")
    os.makedirs(later)
    with open(os.path.join(later, "part-0.json"), "w") as fh:
        fh.write(json.dumps(reading(20, 3)) + "\n")
    run()
    got = {r.window_start.minute: r["count"] for r in read_latest_batch(spark, f"{out}/o").collect()}
    assert got == {0: 6, 10: 3}


def test_distinct_index_and_filter(spark):
    batches = [[reading(1, 1, gt="stairsup"), reading(1, 1, gt="stairsup"), reading(2, 2, gt="null")],
               [reading(2, 3, gt=None), reading(3, 4, gt="Stairsdown")]]
    for b in batches:
        for r in b:
            if r["gt"] is None:
                r.pop("gt")
    landing = fresh("distinct")
    land_json(landing, batches)
    out = fresh("distinct-out")
    idx = act.run_append(act.distinct_index(act.reading_stream(spark, landing)), f"{out}/a", f"{out}/b")
    assert sorted(r.Index for r in idx.collect()) == [1, 2, 3]
    stairs = act.run_append(act.stair_readings(act.reading_stream(spark, landing)), f"{out}/c", f"{out}/d")
    assert sorted(r.gt for r in stairs.collect()) == ["stairsup", "stairsup"]


def write_topic_file(folder, n, rows, offsets=None):
    """One stored-topic Parquet file of (value) rows, landed after the previous ones."""
    table = pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([json.dumps(r).encode() for r in rows], pa.binary()),
        "topic": pa.array(["furniture_orders"] * len(rows)),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array(offsets or list(range(n * 100, n * 100 + len(rows))), pa.int64()),
        "timestamp": pa.array([datetime.datetime(2024, 5, 6, tzinfo=datetime.timezone.utc)] * len(rows),
                              pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    })
    path = os.path.join(folder, f"part-{n}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 100 + n
    os.utime(path, (stamp, stamp))


def test_running_average_two_batches(spark):
    topic = fresh("topic")
    write_topic_file(topic, 0, [{"furniture": "Chair", "price": 10}, {"furniture": "Desk", "price": 10},
                                {"furniture": "Bed", "price": 20}, {"furniture": "Chair", "price": 20}])
    write_topic_file(topic, 1, [{"furniture": "Chair", "price": 30}])
    out = fresh("avg")
    stream = stream_stored_topic(spark, topic, max_files_per_trigger=1)
    drain(to_batch_folders(st.average_price(stream), f"{out}/u", "update"), f"{out}/cu")
    updates = {(r.batch_id, r.furniture): r.avg_price for r in read_batches(spark, f"{out}/u").collect()}
    assert updates == {(0, "Chair"): 15.0, (0, "Desk"): 10.0, (0, "Bed"): 20.0, (1, "Chair"): 20.0}
    stream = stream_stored_topic(spark, topic, max_files_per_trigger=1)
    drain(to_batch_folders(st.average_price(stream), f"{out}/k", "complete"), f"{out}/ck")
    final = {r.furniture: r.avg_price for r in read_latest_batch(spark, f"{out}/k").collect()}
    assert final == {"Chair": 20.0, "Desk": 10.0, "Bed": 20.0}


def test_word_count_per_batch_restarts(spark):
    landing = fresh("lines")
    land_json(landing, [[{"value": "a b  a"}, {"value": ""}], [{"value": "a\tb a"}]])
    out = fresh("wc")
    got = {(r.arrival_file, r.word): r["count"]
           for r in sw.word_count_per_batch(spark, landing, f"{out}/o", f"{out}/c", 1).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (0, ""): 2, (1, "a\tb"): 1, (1, "a"): 1}
    total = {r.word: r["count"] for r in sw.running_word_count(spark, landing, f"{out}/p", f"{out}/q").collect()}
    assert total == {"a": 3, "b": 1, "": 2, "a\tb": 1}


def test_drop_redeliveries_stream(spark):
    topic = fresh("orders")
    write_topic_file(topic, 0, [{"order_id": "o1", "price": 1}, {"order_id": "o2", "price": 2}])
    write_topic_file(topic, 1, [{"order_id": "o1", "price": 1}, {"order_id": "o3"}, {"price": 4}])
    out = fresh("redelivered")
    got = st.run_appended(st.drop_redeliveries(stream_stored_topic(spark, topic, max_files_per_trigger=1)),
                          f"{out}/o", f"{out}/c")
    assert sorted((r.order_id, r.offset) for r in got.collect()) == [("o1", 0), ("o2", 1), ("o3", 101)]


def test_low_latency_decode_runs_continuously(spark):
    from pyspark.sql import functions as F

    # Continuous tasks hold their slot; one partition leaves slots for the checks.
    rate = spark.readStream.format("rate").option("rowsPerSecond", 50).option("numPartitions", 1).load()
    # Made-up order payloads derived from the rate source's counter.
    messages = rate.select(F.lit(0).alias("partition"), F.col("value").alias("offset"),
                           F.to_json(F.struct(F.col("value").cast("string").alias("order_id"),
                                              F.col("value").cast("int").alias("price"))).cast("binary").alias("value"))
    query = st.start_continuous(st.low_latency_decode(messages), fresh("continuous"), query_name="cont_orders")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.sql("SELECT count(*) FROM cont_orders").first()[0] < 20:
            time.sleep(1)
    finally:
        query.stop()
    rows = spark.sql("SELECT offset, order_id, price, furniture FROM cont_orders").collect()
    assert len(rows) >= 20
    assert all(r.order_id == str(r.offset) and r.price == r.offset and r.furniture is None for r in rows)


def test_word_count_over_plain_text_files(spark):
    landing = fresh("text")
    stamp = time.time() - 100
    for n, body in enumerate(["to be  or\n\nnot", "to be\t ok\n"]):
        os.makedirs(os.path.join(landing, f"arrival_file={n}"))
        path = os.path.join(landing, f"arrival_file={n}", "part-0.txt")
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (stamp + n, stamp + n))
    out = fresh("text-out")
    got = {r.word: r["count"] for r in sw.running_word_count(spark, landing, f"{out}/o", f"{out}/c", 1, "text").collect()}
    assert got == {"to": 2, "be": 1, "": 2, "or": 1, "not": 1, "be\t": 1, "ok": 1}


def test_replayed_batch_replaces_its_copy(spark):
    from tidewater.streaming.runner import per_batch_folders, snapshot

    out = fresh("changelog")
    write = per_batch_folders(out)
    write(spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int"), 0)
    write(spark.createDataFrame([("k1", 5)], "k string, v int"), 1)
    write(spark.createDataFrame([("k1", 5)], "k string, v int"), 1)
    log = read_batches(spark, out)
    assert sorted((r.batch_id, r.k, r.v) for r in log.collect()) == [(0, "k1", 1), (0, "k2", 2), (1, "k1", 5)]
    assert sorted(map(tuple, snapshot(log, ["k"]).collect())) == [("k1", 5), ("k2", 2)]


def test_stream_results_as_sql_views(spark):
    from tidewater.streaming.runner import expose_as_view, per_batch_folders

    out = fresh("views")
    write = per_batch_folders(out)
    write(spark.createDataFrame([("walk", 2), ("sit", 1)], "gt string, count bigint"), 0)
    write(spark.createDataFrame([("walk", 3), ("sit", 1)], "gt string, count bigint"), 1)
    expose_as_view(spark, out, "label_counts")
    assert spark.sql("SELECT count FROM label_counts WHERE gt = 'walk'").first()[0] == 3
    expose_as_view(spark, out, "label_current", keys=["gt"])
    assert spark.sql("SELECT count(*) FROM label_current").first()[0] == 2


def test_windows_with_rocksdb_state(spark):
    from tidewater.streaming.runner import ROCKSDB_STATE, session_settings

    landing, out = fresh("rocks"), fresh("rocks-out")
    land_json(landing, [[reading(i, i) for i in range(5)], [reading(10 + i, 12 + i) for i in range(3)]])
    with session_settings(spark, ROCKSDB_STATE):
        stream = act.reading_stream(spark, landing, files_per_trigger=1)
        drain(to_batch_folders(act.window_counts(stream, "10 minutes"), f"{out}/o", "complete"), f"{out}/c")
    got = {r.window_start.minute: r["count"] for r in read_latest_batch(spark, f"{out}/o").collect()}
    assert got == {0: 5, 10: 3}


def test_batch_scan_records_the_stream_schema(spark):
    landing = fresh("scan")
    land_json(landing, [[reading(1, 1), reading(2, 2, gt="stairsup")], [reading(3, 3, user="b")]])
    table, schema = act.batch_scan(spark, landing)
    assert table.columns == act.READING_COLUMNS and table.count() == 3
    assert dict(table.dtypes)["Creation_Time"] == "bigint" and dict(table.dtypes)["x"] == "double"
    stored = fresh("schema") + "/s"
    act.record_schema(spark, schema, stored)
    assert act.load_schema(spark, stored) == schema
    out = fresh("scan-out")
    rows = act.run_append(act.stair_readings(act.reading_stream(spark, landing, act.load_schema(spark, stored))),
                          f"{out}/o", f"{out}/c").collect()
    assert [r.gt for r in rows] == ["stairsup"]


def test_first_copies_across_batches(spark):
    topic = fresh("first-copies")
    # The later file carries an earlier log position for o1: the table must still keep it.
    write_topic_file(topic, 0, [{"order_id": "o1", "price": 2}, {"order_id": "o2", "price": 3}], offsets=[50, 51])
    write_topic_file(topic, 1, [{"order_id": "o1", "price": 1}, {"order_id": "o3"}, {"price": 9}], offsets=[7, 60, 61])
    out = fresh("first-copies-out")
    table = st.first_copies(stream_stored_topic(spark, topic, max_files_per_trigger=1))
    got = st.maintain(table, ["order_id"], f"{out}/log", f"{out}/c").collect()
    assert sorted((r.order_id, r.offset, r.price) for r in got) == [("o1", 7, 1), ("o2", 51, 3), ("o3", 60, None)]
    assert read_batches(spark, f"{out}/log").select("batch_id").distinct().count() == 2
