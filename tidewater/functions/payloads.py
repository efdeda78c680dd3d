"""Strict decoding and encoding of JSON message payloads.

A payload decodes only when it holds exactly one standard JSON object
(white space around it allowed).  Each declared field is taken only when
its JSON type matches: text for strings, integral numbers (no fraction or
exponent) for integers, ``true``/``false`` for booleans.  Anything else -- a
missing member, JSON ``null``, ``"1200"`` for a number, ``1200.5`` for an
integer -- gives NULL for that field.  Any other payload (truncated text,
single quotes, trailing characters, NULL) gives NULL for every field.

Decoding runs in the JVM: the payload is parsed once into a VARIANT and
fields are read by path.  To reject trailing characters the text is parsed
inside a two-element array whose second element is a fixed marker; the
marker only survives when the payload ended exactly where its object did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (field name, Spark type) of the furniture order messages.
ORDER_FIELDS = (("order_id", "string"), ("customer_id", "int"), ("furniture", "string"),
                ("color", "string"), ("price", "int"), ("ts", "bigint"))

# (field name, Spark type) of the employee messages.
EMPLOYEE_FIELDS = (("emp_id", "string"), ("employee_name", "string"), ("department", "string"),
                   ("state", "string"), ("salary", "bigint"), ("age", "int"), ("bonus", "bigint"),
                   ("ts", "bigint"), ("new", "boolean"))

_MARKER = "~end-of-payload~"
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def _field_expr(obj: str, name: str, spark_type: str) -> str:
    path = f"'$.{name}'"
    kind = f"schema_of_variant(variant_get({obj}, {path}))"
    if spark_type == "string":
        return f"CASE WHEN {kind} = 'STRING' THEN variant_get({obj}, {path}, 'string') END"
    if spark_type == "boolean":
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN variant_get({obj}, {path}, 'boolean') END"
    if spark_type in _INTEGRAL:
        return f"CASE WHEN {kind} = 'BIGINT' THEN try_variant_get({obj}, {path}, '{spark_type}') END"
    raise ValueError(f"unsupported field type {spark_type}")


def with_json_fields(df: DataFrame, payload: Column, fields, object_flag: str | None = None,
                     barrier: bool = True) -> DataFrame:
    """Append one typed column per field decoded from the text ``payload``.

    ``object_flag`` names an optional boolean column telling whether the
    payload was a single JSON object at all.

    The decoded values leave through a one-row ``inline`` generator.  A
    later filter on them (``status = 'valid'``, ``emp_id IS NOT NULL``)
    then stays above the decoding instead of being pushed below it with
    the parse inlined once per field reference, so each payload is parsed
    exactly once.  ``barrier=False`` gives a plain projection instead, for
    pure pass-through decoding (continuous processing allows no generators).
    """
    # Of a repeated member the last value counts, as in other JSON readers.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f', "{_MARKER}"]')))
    is_object = F.expr(
        f"coalesce(try_variant_get(__wrapped, '$[1]', 'string') = '{_MARKER}' "
        f"AND variant_get(__wrapped, '$[2]') IS NULL "
        f"AND schema_of_variant(variant_get(__wrapped, '$[0]')) LIKE 'OBJECT%', false)")
    flag = object_flag or "__is_object"
    keep = list(df.columns)
    staged = (df.withColumn("__wrapped", wrapped)
              .withColumn(flag, is_object)
              .withColumn("__object", F.expr(f"CASE WHEN `{flag}` THEN variant_get(__wrapped, '$[0]') END")))
    decoded = [F.expr(_field_expr("__object", n, t)).alias(n) for n, t in fields]
    if barrier:
        out = staged.select(*keep, F.inline(F.array(F.struct(F.col(flag), *decoded))))
    else:
        out = staged.select(*keep, F.col(flag), *decoded)
    return out if object_flag else out.drop(flag)


def decode_orders(messages: DataFrame, keep=("partition", "offset"), object_flag: str | None = None,
                  barrier: bool = True) -> DataFrame:
    """Order messages with their decoded fields beside the ``keep`` columns."""
    base = messages.select(*keep, F.col("value").cast("string").alias("__text"))
    return with_json_fields(base, F.col("__text"), ORDER_FIELDS, object_flag, barrier).drop("__text")


def decode_employees(messages: DataFrame, keep=("partition", "offset"), object_flag: str | None = None) -> DataFrame:
    """Employee messages with their decoded fields beside the ``keep`` columns."""
    base = messages.select(*keep, F.col("value").cast("string").alias("__text"))
    return with_json_fields(base, F.col("__text"), EMPLOYEE_FIELDS, object_flag).drop("__text")


def to_json_bytes(*cols: str) -> Column:
    """A UTF-8 JSON object of the given columns (NULL members omitted)."""
    return F.to_json(F.struct(*cols)).cast("binary")


# --------------------------------------------------------------------------
# The same decoding in DuckDB SQL, for statements that state results over the tables.

def duckdb_decode_sql(table: str, fields, keep=("partition", "\"offset\"")) -> str:
    """SELECT of ``keep`` plus strictly decoded ``fields`` from ``table.value``."""
    cols = []
    for name, spark_type in fields:
        path = f"'$.\"{name}\"'"
        jt = f"json_type(j, {path})"
        if spark_type == "string":
            e = f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(j, {path}) END"
        elif spark_type == "boolean":
            e = f"CASE WHEN {jt} = 'BOOLEAN' THEN CAST(json_extract_string(j, {path}) AS BOOLEAN) END"
        else:
            duck = {"int": "INTEGER", "bigint": "BIGINT"}[spark_type]
            e = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, {path}) AS {duck}) END"
        cols.append(f"{e} AS {name}")
    objects = (f"SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j, "
               f"coalesce(json_type(v) = 'OBJECT', false) AS is_object "
               f"FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM {table})")
    return f"SELECT {', '.join(keep)}, is_object, {', '.join(cols)} FROM ({objects})"
