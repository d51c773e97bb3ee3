"""Insert requests: JSON array bodies decoded into records.

A request row carries the endpoint and the submitted JSON text.  Bodies are
decoded where they are read and never shuffled.  A retried submission repeats
its whole row; each of these rows is decoded by itself and has a number of its
own, ``copy``, that keeps their records apart.

Decoding is the one step written in Python: Spark's JSON readers normalise
numbers (``3.0`` becomes ``3`` and ``1e2`` becomes ``100.0``) and accept
trailing text after a value, while a record's numbers must be kept exactly as
written.  The decoder runs per Arrow batch with ``mapInPandas`` and emits
flat rows; all validation after it is Spark expressions and joins.

Decoded rows (``DECODED_SCHEMA``):

* one row per array element, ``pos`` 0-based, with the element's JSON type
  and, for objects, three parallel arrays of keys, JSON types and values;
* one row with ``pos`` null for a request with no elements (a body that is
  not an array, or an empty array), so every request appears.

Each row also carries ``body_kind`` (``array``, ``empty``, ``invalid_json``
or ``not_array``) and ``n_elements``.
"""

from __future__ import annotations

import json
import json.scanner
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("copy", T.LongType()),
        T.StructField("body_kind", T.StringType()),
        T.StructField("n_elements", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("elem_type", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)


class _Number(str):
    """A JSON number, kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _utf8(text: str) -> str:
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def _json_type(value) -> str:
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "object"
    return "array"


def _json_value(value) -> str | None:
    if isinstance(value, str):
        return _utf8(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return None


_JSON_OPTIONS = {"parse_int": _Number, "parse_float": _Number, "parse_constant": _reject_constant}


def _load_nested(body: str):
    """Read JSON of any nesting depth.

    The usual reader gives up at a fixed depth.  The one written in Python
    nests only interpreter frames, whose limit is raised to the body's depth.
    """
    decoder = json.JSONDecoder(**_JSON_OPTIONS)
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(limit + 3 * (body.count("[") + body.count("{")))
    try:
        return decoder.decode(body)
    finally:
        sys.setrecursionlimit(limit)


def parse_body(body: str | None) -> tuple[str, list | None]:
    """Classify a body and return its elements when it is a JSON array."""
    if body is None or body.strip() == "":
        return "empty", None
    try:
        try:
            value = json.loads(body, **_JSON_OPTIONS)
        except RecursionError:
            value = _load_nested(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(value, list):
        return "not_array", None
    return "array", value


def _element_rows(body: str | None) -> Iterator[tuple]:
    """The decoded columns of one body, from ``body_kind`` on."""
    kind, elements = parse_body(body)
    n = len(elements) if elements is not None else None
    if not elements:
        yield kind, n, None, None, None, None, None
        return
    for pos, element in enumerate(elements):
        etype = _json_type(element)
        if etype == "object":
            vals = list(element.values())
            yield (kind, n, pos, etype, [_utf8(k) for k in element],
                   [_json_type(v) for v in vals], [_json_value(v) for v in vals])
        else:
            yield kind, n, pos, etype, None, None, None


# Decoded rows handed back to Spark at a time, and requests (and bytes) handed to Python at a time.
# Both bound a task's memory, however many requests there are and however many records they hold.
_CHUNK_ROWS = 2_000
_BATCH_REQUESTS = "250"
_BATCH_BYTES = "4m"


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in DECODED_SCHEMA.fields])
    return frame.astype({"n_elements": "Int32", "pos": "Int32"})


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    for pdf in batches:
        for *request, body in zip(
            pdf["request_id"], pdf["endpoint"], pdf["received_at"], pdf["copy"], pdf["body"]
        ):
            for row in _element_rows(body):
                rows.append((*request, *row))
                if len(rows) == _CHUNK_ROWS:
                    yield _frame(rows)
                    rows = []
    if rows:
        yield _frame(rows)


# The decoder is shipped to the Python workers with its code, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode request rows into element rows.

    ``copy`` is stable within one plan over stored requests.  Store the decoded or checked rows before joining them
    with what was computed from them.
    """
    requests.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", _BATCH_REQUESTS)
    requests.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    copy = F.monotonically_increasing_id().alias("copy")
    return requests.select("request_id", "endpoint", "received_at", copy, "body").mapInPandas(
        _decode, DECODED_SCHEMA
    )


def request_records(decoded: DataFrame) -> DataFrame:
    """One row per field of each object element (a non-object element gives
    one row with a null field), repeated per retried copy.

    Columns: ``request_id, endpoint, pos, field, json_type, value``.
    """
    elements = decoded.where(F.col("pos").isNotNull())
    fields = elements.where(F.col("elem_type") == "object").select(
        "request_id",
        "endpoint",
        "pos",
        F.inline(F.arrays_zip(F.col("keys").alias("field"), F.col("types").alias("json_type"), F.col("values").alias("value"))),
    )
    others = elements.where(F.col("elem_type") != "object").select(
        "request_id",
        "endpoint",
        "pos",
        F.lit(None).cast("string").alias("field"),
        F.col("elem_type").alias("json_type"),
        F.lit(None).cast("string").alias("value"),
    )
    return fields.unionByName(others).select(
        "request_id", "endpoint", "pos", "field", "json_type", "value"
    )


def malformed_requests(decoded: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON array, with the reason, per copy."""
    return decoded.where(F.col("body_kind") != "array").select(
        "request_id", "endpoint", "received_at", F.col("body_kind").alias("reason"))
