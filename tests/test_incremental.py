"""Jobs that keep tables up to date piece by piece: reruns, late rows and other cuts give the same result."""

from __future__ import annotations

import datetime
import json
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tests.test_streaming import BASE_NS, MINUTE_NS, fresh, land_json
from tidewater.plans import employee_table, periods
from tidewater.sources.topics import TOPIC_SCHEMA, stream_stored_topic
from tidewater.streaming import activity, sessions, trends
from tidewater.streaming.compaction import SNAPSHOTS
from tidewater.streaming.percentiles import run_live_percentiles
from tidewater.streaming.redeliveries import run_without_redeliveries
from tidewater.streaming.words import line_stream

START = datetime.datetime(2024, 5, 6, tzinfo=datetime.timezone.utc)


def messages(spark, rows):
    """Topic records from (seconds after the start, partition, offset, payload)."""
    full = [(None, json.dumps(value).encode(), "t", part, offset, START + datetime.timedelta(seconds=at), 0) for at, part, offset, value in rows]
    return spark.createDataFrame(full, TOPIC_SCHEMA)


def stream(spark, batches):
    """A stream with one micro-batch for each list of topic rows."""
    folder = tempfile.mkdtemp(prefix="tidewater-topic-")
    for n, rows in enumerate(batches):
        messages(spark, rows).coalesce(1).write.parquet(f"{folder}/batch={n:03}")
        for name in os.listdir(f"{folder}/batch={n:03}"):
            os.utime(f"{folder}/batch={n:03}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))
    return stream_stored_topic(spark, folder, max_files_per_trigger=1)


# ---------------------------------------------------------------- sales mart

def order(order_id, customer=1, price=100, furniture="Bed", day=0):
    return {"order_id": order_id, "customer_id": customer, "furniture": furniture, "color": "x", "price": price,
            "ts": int(START.timestamp()) + 86400 * day}


# ---------------------------------------------------------------- sessions

def test_sessions_do_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(3)
    readings = [{"Index": k, "Creation_Time": BASE_NS + int(rng.choice((k, k / 7, 40)) * MINUTE_NS), "User": rng.choice(("a", None)), "Device": "d"}
                for k in range(60)] + [{"Index": 1, "User": "a"}]
    # Exactly the pause apart, and a microsecond more.
    readings += [{"Creation_Time": BASE_NS + at, "User": "b", "Device": None} for at in (0, MINUTE_NS, 2 * MINUTE_NS + 1000)]
    expected = []
    for user, device in (("a", "d"), (None, "d"), ("b", None)):
        times = sorted(r["Creation_Time"] // 1000 for r in readings if (r.get("User"), r.get("Device")) == (user, device) and "Creation_Time" in r)
        for at in times:
            if expected and expected[-1][:2] == [user, device] and at - expected[-1][3] <= MINUTE_NS // 1000:
                expected[-1][3:] = [at, expected[-1][4] + 1]
            else:
                expected.append([user, device, at, at, 1])
    for _ in range(2):
        rng.shuffle(readings)
        landing, out = fresh("sessions"), fresh("sessions-out")
        land_json(landing, [readings[:5], readings[5:30], readings[30:]])
        got = sessions.run_sessions(activity.reading_stream(spark, landing), f"{out}/a", f"{out}/b").select(
            "User", "Device", F.unix_micros("session_start"), F.unix_micros("session_end"), "readings")
        assert as_bag(got.collect()) == as_bag(expected)


# ---------------------------------------------------------------- redelivered orders

def test_redeliveries_within_the_delay_whatever_the_batches(spark):
    rng = random.Random(4)
    times = sorted(rng.randrange(900) for _ in range(80))
    rows = [(at, k % 3, k, order(rng.choice(("a", "b", "c", str(k), None)), price=k)) for k, at in enumerate(times)]
    rows += [(1200, 0, 200, order("z")), (1320, 0, 201, order("z")), (1321, 0, 202, order("z")), (1321, 0, 203, order("z"))]
    rows.sort(key=lambda r: r[:3])
    kept, last = [], {}
    for at, part, offset, value in rows:
        if value["order_id"] is not None and at - last.get(value["order_id"], -10**6) > 120:
            last[value["order_id"]] = at
            kept.append((part, offset, value["order_id"], value["price"]))
    for cuts in ([], [1, 2, 3, 40, 60], [80]):
        out = fresh("once")
        got = run_without_redeliveries(stream(spark, [rows[a:b] for a, b in zip([0, *cuts], [*cuts, None])]), f"{out}/a", f"{out}/memory", f"{out}/c")
        assert sorted((r.partition, r.offset, r.order_id, r.price) for r in got.collect()) == sorted(kept)
        remembered = spark.read.parquet(f"{out}/memory/{len(cuts) % 2}")
        assert [r.order_id for r in remembered.collect()] == ["z"]


# ---------------------------------------------------------------- salaries


# ---------------------------------------------------------------- compacted table

def test_lookups_do_not_notice_compactions(spark, monkeypatch):
    rng = random.Random(5)
    batches = [[(900 * day + k, k % 2, 100 * day + k, {"emp_id": rng.choice(("a", "b", "c", None)), "salary": rng.choice((None, k)), "new": rng.choice((True, None))})
                for k in range(12)] for day in range(5)]
    table = employee_table.employee_table(spark, fresh("compacted"))
    store = lambda n: table.store(employee_table.as_changes(messages(spark, batches[n])), n)

    def check(last):
        expected = {}
        for _, _, _, value in sorted((row for batch in batches[:last + 1] for row in batch), key=lambda r: r[:3]):
            if value["emp_id"]:
                record = expected.setdefault(value["emp_id"], {"salary": None, "new": None, "messages": 0})
                record.update({field: v for field, v in value.items() if v is not None and field != "emp_id"}, messages=record["messages"] + 1)
        got = employee_table.current_records(table).collect()
        assert {r.emp_id: {"salary": r.salary, "new": r.new, "messages": r.messages} for r in got} == expected

    assert employee_table.current_records(table).count() == 0
    table.compact()
    for n in range(3):
        store(n)
    check(2)
    before = table.lookup()
    table.compact()
    check(2)
    assert before.count() == len({v["emp_id"] for b in batches[:3] for *_, v in b} - {None})
    # Batches that arrive again, before and after the snapshot that covers them.
    store(1)
    store(3)
    store(3)
    check(3)

    # During a compaction a batch arrives again and a new one arrives; then the compaction breaks off.
    write = table._write

    def broken(rows, kind, number):
        monkeypatch.setattr(table, "_write", write)
        store(3)
        store(4)
        rows.write.parquet(f"{table.path}/{kind}/{number}_broken")
        os.remove(f"{table.path}/{kind}/{number}_broken/_SUCCESS")
        raise OSError

    monkeypatch.setattr(table, "_write", broken)
    with pytest.raises(OSError):
        table.compact()
    check(4)
    table.compact()
    check(4)
    assert [number for number, _ in table._complete(SNAPSHOTS)] == [4, 2]
    assert [r.emp_id for r in employee_table.current_records(table, ["b", "?"]).collect()] == ["b"]
    # A batch that the snapshot passed over can't be added behind its back.
    with pytest.raises(ValueError):
        table.store(table.lookup(), -1)


# ---------------------------------------------------------------- sketches kept by streams

def test_trending_words_stay_in_their_bounds(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choice(("the", "of", f"w{int(rng.paretovariate(0.7)) % 400}", f"once{k}-{j}")) for j in range(40)) for k in range(150)]
    for cuts in ([], [10, 60, 61]):
        landing, out = fresh("trends"), fresh("trends-out")
        parts = [lines[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
        land_json(landing, [[{"value": line} for line in part] for part in parts])
        got = trends.run_trending(line_stream(spark, landing, 1), f"{out}/a", f"{out}/memory", f"{out}/c", counters=100, share=0.04).collect()
        exact = Counter(word for line in lines for word in line.split())
        assert {r.total_words for r in got} == {exact.total()}
        assert all(exact[r.word] - exact.total() / 100 <= r["count"] <= exact[r.word] for r in got)
        assert {w for w, n in exact.items() if n >= 0.05 * exact.total()} <= {r.word for r in got}
        assert min(exact[r.word] for r in got) >= 0.04 * exact.total()
        assert spark.read.parquet(f"{out}/memory/*").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 101


def test_percentiles_whatever_the_batches(spark):
    rng = random.Random(7)
    prices = [int(rng.lognormvariate(6, 1)) for _ in range(4000)]
    rows = [(k, 0, k, order("x", price=p)) for k, p in enumerate(prices)] + [(5000, 0, 5000, order("y", furniture=None, price=None))]
    for cuts in ([], [50, 51, 3000]):
        out = fresh("percentiles")
        got = {r.furniture: r for r in run_live_percentiles(stream(spark, [rows[a:b] for a, b in zip([0, *cuts], [*cuts, None])]),
                                                          f"{out}/a", f"{out}/memory", f"{out}/c", interval=None).collect()}
        assert tuple(got[None])[1:] == (0, None, None, None) and got["Bed"].prices == 4000
        for q, value in ((0.5, got["Bed"].p50), (0.9, got["Bed"].p90), (0.99, got["Bed"].p99)):
            assert value in prices
            assert sum(p < value for p in prices) <= (q + 0.01) * 4000 and sum(p <= value for p in prices) >= (q - 0.01) * 4000


# ---------------------------------------------------------------- customers of periods

def test_customers_by_period(spark, tables, duck_tables):
    exact = dict(((a, b), n) for a, b, n in duck_tables.execute("""
        WITH l AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS month
                   FROM retail_lines WHERE CustomerID IS NOT NULL AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL),
             m AS (SELECT DISTINCT month FROM l)
        SELECT a.month, b.month, COUNT(DISTINCT CustomerID) FROM m a JOIN m b ON a.month <= b.month JOIN l ON l.month BETWEEN a.month AND b.month
        GROUP BY ALL""").fetchall())
    got = {(r.from_month, r.to_month): r.customers for r in periods.run_distinct_customers_by_period(spark, tables).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
