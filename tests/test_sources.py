"""File sources and sinks round trips, and proto3 encode/decode inside Spark."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.protobuf import decode_employee, encode_employee
from tidewater.plans.retail import SCHEMA_DOCUMENT
from tidewater.sources import files


def test_text_csv_round_trip_keeps_cells(spark):
    # Made-up cells: surrounding spaces, quotes, commas, empty text and NULL.
    rows = [(" 12", 'say "hi"', "a,b"), ("", None, "  "), ("x\ty", "plain", "£3.10")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = tempfile.mkdtemp(prefix="tidewater-csv-") + "/t"
    files.write_csv(df, path)
    back = files.read_text_csv(spark, path)
    assert back.columns == ["a", "b", "c"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_json_lines_and_schema_document(spark):
    path = tempfile.mkdtemp(prefix="tidewater-json-") + "/t"
    spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "Index long, gt string, x double").write.json(path)
    inferred = files.read_json_lines(spark, path)
    assert dict(inferred.dtypes) == {"Index": "bigint", "gt": "string", "x": "double"}
    schema = files.schema_from_document(SCHEMA_DOCUMENT)
    assert [f.name for f in schema.fields][:3] == ["InvoiceNo", "StockCode", "Description"]
    assert schema["InvoiceNo"].metadata == {"unique": True}


records = st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.sampled_from([None, "", "Ann"]),
                    st.sampled_from([None, "IT"]), st.sampled_from([None, "CA"]),
                    st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)),
                    st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)),
                    st.one_of(st.none(), st.integers(0, 100_000)),
                    st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1)), st.one_of(st.none(), st.booleans()))


@settings(max_examples=10, deadline=None)
@given(st.lists(records, min_size=1, max_size=20))
def test_decoding_inverts_encoding(spark, recs):
    schema = ("emp_id string, employee_name string, department string, state string, salary bigint, "
              "age int, bonus bigint, ts bigint, new boolean")
    df = spark.createDataFrame(recs, schema)
    back = df.select(encode_employee().alias("p")).select(decode_employee("p").alias("d")).select("d.*").collect()
    defaults = ("", "", "", "", 0, 0, 0, 0, False)
    for rec, row in zip(recs, back):
        assert row.ok
        want = tuple(d if v is None else v for v, d in zip(rec, defaults))
        assert tuple(row)[1:] == want
