"""proto3 ``Employee`` messages: canonical encoding and decoding.

Message layout (field number, name, proto3 type)::

    1 emp_id         string
    2 employee_name  string
    3 department     string
    4 state          string
    5 salary         int32
    6 age            int32
    7 bonus          int32
    8 ts             int64
    9 new            bool

Encoding is a Spark SQL expression (no Python): fields in ascending
number, each once; a field that is NULL, empty text, 0 or false is
omitted; varints are minimal and a negative int32 takes ten bytes.
Decoding needs a loop over the wire format, so it runs as a vectorised
pandas UDF around a small wire-format reader.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

# Ship this module's functions to Python workers by value, so workers do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPLOYEE_LAYOUT = (
    (1, "emp_id", "string"),
    (2, "employee_name", "string"),
    (3, "department", "string"),
    (4, "state", "string"),
    (5, "salary", "int32"),
    (6, "age", "int32"),
    (7, "bonus", "int32"),
    (8, "ts", "int64"),
    (9, "new", "bool"),
)

_WIRE_VARINT, _WIRE_FIXED64, _WIRE_LEN, _WIRE_START_GROUP, _WIRE_END_GROUP, _WIRE_FIXED32 = 0, 1, 2, 3, 4, 5
_INT32_MIN, _INT32_MAX = -(2 ** 31), 2 ** 31 - 1
_MAX_FIELD_NUMBER = 2 ** 29 - 1
_MAX_DEPTH = 100  # of nested groups, as in the protobuf runtime


# ------------------------------------------------------------------ encoding

def _varint_sql(v: str) -> str:
    """SQL for the minimal varint bytes of bigint ``v`` read as unsigned 64-bit."""
    groups = " + ".join(f"CAST({v} >= {1 << (7 * k)} AS INT)" for k in range(1, 9))
    n = f"IF({v} < 0, 10, 1 + {groups})"
    byte = f"(shiftrightunsigned({v}, 7 * k__) & 127) | IF(k__ < {n} - 1, 128, 0)"
    return f"unhex(array_join(transform(sequence(0, {n} - 1), k__ -> lpad(hex({byte}), 2, '0')), ''))"


def _field_sql(number: int, name: str, kind: str) -> str:
    col = f"`{name}`"
    if kind == "string":
        tag = f"{(number << 3) | _WIRE_LEN:02X}"
        data = f"CAST({col} AS BINARY)"
        return (f"IF(coalesce({col}, '') = '', X'', "
                f"concat(X'{tag}', {_varint_sql(f'CAST(octet_length({data}) AS BIGINT)')}, {data}))")
    tag = f"{(number << 3) | _WIRE_VARINT:02X}"
    if kind == "bool":
        return f"IF(coalesce({col}, false), X'{tag}01', X'')"
    value = f"CAST({col} AS BIGINT)"
    part = f"IF(coalesce({value}, 0) = 0, X'', concat(X'{tag}', {_varint_sql(value)}))"
    if kind == "int32":
        # Out of int32 range: the record cannot be encoded.
        return f"IF({value} NOT BETWEEN {_INT32_MIN} AND {_INT32_MAX}, CAST(NULL AS BINARY), {part})"
    return part


def encode_employee() -> Column:
    """Canonical proto3 bytes of the employee columns in scope (see module doc)."""
    parts = ", ".join(_field_sql(n, name, kind) for n, name, kind in EMPLOYEE_LAYOUT)
    return F.expr(f"concat(X'', {parts})")


# ------------------------------------------------------------------ decoding

class WireError(ValueError):
    """The bytes are not a complete message of the expected layout."""


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        if pos >= len(buf) or shift >= 70:
            raise WireError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7


def _signed(value: int, bits: int) -> int:
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def _read_value(buf: bytes, pos: int, number: int, wire: int, depth: int = 1):
    """Read one field value after its tag; returns (value, new position)."""
    end = len(buf)
    if wire == _WIRE_VARINT:
        return _varint(buf, pos)
    if wire == _WIRE_FIXED64:
        if pos + 8 > end:
            raise WireError("truncated fixed64")
        return buf[pos:pos + 8], pos + 8
    if wire == _WIRE_LEN:
        size, pos = _varint(buf, pos)
        if pos + size > end:
            raise WireError("truncated bytes")
        return buf[pos:pos + size], pos + size
    if wire == _WIRE_FIXED32:
        if pos + 4 > end:
            raise WireError("truncated fixed32")
        return buf[pos:pos + 4], pos + 4
    if wire == _WIRE_START_GROUP:
        # A (deprecated) group: skip fields up to the end tag of the same number.
        if depth > _MAX_DEPTH:
            raise WireError("groups nested too deeply")
        while True:
            if pos >= end:
                raise WireError("unterminated group")
            key, pos = _varint(buf, pos)
            inner_number, inner_wire = key >> 3, key & 7
            if not 0 < inner_number <= _MAX_FIELD_NUMBER:
                raise WireError("invalid field number")
            if inner_wire == _WIRE_END_GROUP:
                if inner_number != number:
                    raise WireError("mismatched end of group")
                return None, pos
            _, pos = _read_value(buf, pos, inner_number, inner_wire, depth + 1)
    raise WireError(f"unexpected wire type {wire}")


def decode_message(buf: bytes, layout=EMPLOYEE_LAYOUT) -> dict:
    """Decode one proto3 message; absent fields take their proto3 defaults.

    Unknown field numbers (and known numbers sent with another wire type,
    groups included) are skipped; a repeated field keeps its last value.  Raises
    :class:`WireError` for truncated or malformed input, including text
    fields that are not valid UTF-8.
    """
    by_number = {n: (name, kind) for n, name, kind in layout}
    out = {name: ("" if kind == "string" else False if kind == "bool" else 0) for _, name, kind in layout}
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        number, wire = key >> 3, key & 7
        if not 0 < number <= _MAX_FIELD_NUMBER:
            raise WireError("invalid field number")
        value, pos = _read_value(buf, pos, number, wire)
        spec = by_number.get(number)
        if spec is None:
            continue
        name, kind = spec
        if kind == "string":
            if wire != _WIRE_LEN:
                continue
            try:
                out[name] = bytes(value).decode("utf-8")
            except UnicodeDecodeError as exc:
                raise WireError("invalid UTF-8") from exc
        elif wire != _WIRE_VARINT:
            continue
        elif kind == "int32":
            out[name] = _signed(value, 32)
        elif kind == "int64":
            out[name] = _signed(value, 64)
        elif kind == "bool":
            out[name] = value != 0
    return out


DECODED_EMPLOYEE = StructType([
    StructField("ok", BooleanType()),
    StructField("emp_id", StringType()), StructField("employee_name", StringType()),
    StructField("department", StringType()), StructField("state", StringType()),
    StructField("salary", IntegerType()), StructField("age", IntegerType()),
    StructField("bonus", IntegerType()), StructField("ts", LongType()),
    StructField("new", BooleanType()),
])


def _decode_series(contents: pd.Series) -> pd.DataFrame:
    rows = []
    names = [f.name for f in DECODED_EMPLOYEE.fields[1:]]
    for content in contents:
        try:
            if content is None:
                raise WireError("no content")
            fields = decode_message(bytes(content))
            rows.append({"ok": True, **fields})
        except WireError:
            rows.append({"ok": False, **{n: None for n in names}})
    frame = pd.DataFrame(rows, columns=["ok", *names])
    for n in ("salary", "age", "bonus"):
        frame[n] = frame[n].astype("Int32")
    frame["ts"] = frame["ts"].astype("Int64")
    frame["new"] = frame["new"].astype("boolean")
    frame["ok"] = frame["ok"].astype("bool")
    return frame


decode_employee = F.pandas_udf(_decode_series, DECODED_EMPLOYEE)
decode_employee.__doc__ = "Struct of ``ok`` and the nine employee fields decoded from a binary column."
