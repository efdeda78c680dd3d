"""proto3 Employee encoding and decoding, checked against the protobuf runtime."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.protobuf import EMPLOYEE_LAYOUT, WireError, decode_message, encode_employee

pb = pytest.importorskip("google.protobuf")


def employee_class():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="employee_test.proto", syntax="proto3", package="t")
    msg = fdp.message_type.add(name="Employee")
    types = {"string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
             "int32": descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
             "int64": descriptor_pb2.FieldDescriptorProto.TYPE_INT64,
             "bool": descriptor_pb2.FieldDescriptorProto.TYPE_BOOL}
    for number, name, kind in EMPLOYEE_LAYOUT:
        msg.field.add(name=name, number=number, type=types[kind],
                      label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Employee"))


Employee = employee_class()
SCHEMA = ("emp_id string, employee_name string, department string, state string, salary bigint, "
          "age int, bonus bigint, ts bigint, new boolean")

int32s = st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1), st.sampled_from([0, 1, 127, 128, -1]))
records = st.tuples(st.one_of(st.none(), st.text(max_size=6)), st.one_of(st.none(), st.text(max_size=6)),
                    st.sampled_from([None, "", "IT", "HR"]), st.sampled_from([None, "CA", "RJ"]),
                    int32s, int32s, int32s, st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1)),
                    st.one_of(st.none(), st.booleans()))


def canonical(rec):
    m = Employee()
    for (_, name, _), v in zip(EMPLOYEE_LAYOUT, rec):
        if v is not None:
            setattr(m, name, v)
    return m.SerializeToString(deterministic=True)


@settings(max_examples=20, deadline=None)
@given(st.lists(records, min_size=1, max_size=25))
def test_encoding_equals_protobuf_runtime(spark, recs):
    df = spark.createDataFrame(recs, SCHEMA)
    got = [bytes(r[0]) for r in df.select(encode_employee()).collect()]
    assert got == [canonical(r) for r in recs]


def test_out_of_range_and_empty(spark):
    df = spark.createDataFrame([(None,) * 9, ("e", None, None, None, 2 ** 31, None, None, None, None)], SCHEMA)
    got = [r[0] for r in df.select(encode_employee()).collect()]
    assert bytes(got[0]) == b"" and got[1] is None


@settings(max_examples=200, deadline=None)
@given(records, st.integers(0, 40), st.binary(max_size=4))
def test_decoder_agrees_with_runtime_on_damaged_bytes(rec, cut, tail):
    data = canonical(rec)[:cut] + tail
    try:
        ref = Employee()
        ref.ParseFromString(data)
        want = {name: getattr(ref, name) for _, name, _ in EMPLOYEE_LAYOUT}
    except Exception:
        want = None
    try:
        have = decode_message(data)
    except WireError:
        have = None
    assert have == want


def test_groups_of_unknown_fields_are_skipped_like_the_runtime():
    base = canonical(("e1", "Ann", "IT", "CA", 10, 30, 0, 5, True))
    for extra in (b"\x53\x54", b"\x53\x08\x01\x54", b"\x53", b"\x54", b"\x53\x5c"):
        data = base + extra
        try:
            ref = Employee()
            ref.ParseFromString(data)
            want = {name: getattr(ref, name) for _, name, _ in EMPLOYEE_LAYOUT}
        except Exception:
            want = None
        try:
            have = decode_message(data)
        except WireError:
            have = None
        assert have == want, extra


def test_field_numbers_beyond_the_maximum_are_rejected():
    for hexed in ("f0b2d8d8232e", "1203416e6e300540ffffffffffffffffff01480180dec79f5315"):
        with pytest.raises(WireError):
            decode_message(bytes.fromhex(hexed))
