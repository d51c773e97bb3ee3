"""Plain-Python statements of the parsing and validation rules.

They follow the written rules one record at a time, with no Spark, and serve
as the expected results for the distributed jobs on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

CANDIDATES = [",", ";", "\t", " "]
NULL_TOKENS = {
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
UTC = dt.timezone.utc


# -- delimited lines ----------------------------------------------------------

def split_raw(line: str, d: str) -> list[str]:
    """Fields with their quotes, scanning one character at a time."""
    fields, start, n = [], 0, len(line)
    while True:
        j = start
        if j < n and line[j] == '"':
            j += 1
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    j += 1
                    break
                j += 1
        while j < n and line[j] != d:
            j += 1
        fields.append(line[start:j])
        if j >= n:
            return fields
        start = j + 1


def unquote(field: str) -> str:
    if not field.startswith('"'):
        return field
    out, j, n = [], 1, len(field)
    while j < n:
        if field[j] == '"':
            if j + 1 < n and field[j + 1] == '"':
                out.append('"')
                j += 2
                continue
            j += 1
            break
        out.append(field[j])
        j += 1
    return "".join(out) + field[j:]


def clean(field: str) -> str | None:
    v = unquote(field)
    return None if v == "" or v in NULL_TOKENS else v


def detect(headers: list[str], lines: list[tuple[int, str]]) -> str | None:
    non_blank = sorted((no, t) for no, t in lines if t != "")
    if not non_blank:
        return None
    first = non_blank[0][1]
    for d in CANDIDATES:
        if len(split_raw(first, d)) == len(headers):
            return d
    return None


def scan(headers: list[str], lines: list[tuple[int, str]]):
    """(delimiter, kept {line_no: fields}, dropped {line_no: count})."""
    d = detect(headers, lines)
    kept, dropped = {}, {}
    if d is None:
        return d, kept, dropped
    w = len(headers)
    for no, text in lines:
        if text == "":
            continue
        raw = split_raw(text, d)
        if len(raw) > w:
            dropped[no] = len(raw)
        else:
            fields = [clean(f) for f in raw]
            kept[no] = fields + [None] * (w - len(fields))
    return d, kept, dropped


def whole_long(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = Decimal(t)
    except InvalidOperation:
        return None
    if v != v.to_integral_value():
        return None
    i = int(v)
    return i if -(2**63) <= i < 2**63 else None


_HISTORY = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def history_ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _HISTORY.fullmatch(text)
    if not m:
        return None
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    h, mi, s = int(m[4] or 0), int(m[5] or 0), int(m[6] or 0)
    us = int((m[7] or ".")[1:7].ljust(6, "0"))
    try:
        value = dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None
    zone = m[8]
    if zone and zone != "Z" and (int(zone[1:3]) > 18 or int(zone[4:6]) > 59):
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


# -- requests -------------------------------------------------------------------

class _Num(str):
    pass


def _no_constant(name):
    raise ValueError(name)


def body_kind(body: str):
    if body.strip() == "":
        return "empty", None
    try:
        value = json.loads(body, parse_int=_Num, parse_float=_Num, parse_constant=_no_constant)
    except ValueError:
        return "invalid_json", None
    if not isinstance(value, list):
        return "not_array", None
    return "array", value


def json_type(v) -> str:
    if isinstance(v, _Num):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "object" if isinstance(v, dict) else "array"


_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def is_blank(text: str) -> bool:
    return all(ch.isspace() for ch in text)


def integer_of(v) -> tuple[bool, int | None]:
    """(type ok, value) for an integer field."""
    t = json_type(v)
    if t == "boolean":
        return True, int(v)
    if t == "number":
        d = Decimal(v)
        if d == d.to_integral_value():
            i = int(d)
            return True, i if -(2**63) <= i < 2**63 else None
        return False, None
    if t == "string" and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", v.strip(_SPACE)):
        return True, whole_long(v.strip(_SPACE))
    return False, None


_REQUEST = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z?)?")


def request_ts(text: str) -> dt.datetime | None:
    m = _REQUEST.fullmatch(text)
    if not m:
        return None
    try:
        value = dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4] or 0), int(m[5] or 0), int(m[6] or 0))
    except ValueError:
        return None
    return value


REQUIRED = {
    "employees": [("name", "text"), ("hire_date", "text"), ("department_id", "int"), ("job_id", "int")],
    "departments": [("department_name", "text")],
    "jobs": [("job_title", "text")],
}
LABEL = {"employees": "name", "departments": "department_name", "jobs": "job_title"}


def failures(endpoint: str, body: str, dept_ids: set, job_ids: set, lo: int = 1, hi: int = 1000):
    """Every failure of one request as (stage, pos, order, rule_order, field, rule)."""
    kind, elems = body_kind(body)
    if kind != "array":
        return [(1, None, 0, 0, None, "payload")]
    out = []
    for pos, e in enumerate(elems):
        if not isinstance(e, dict):
            out.append((2, pos, -1, 0, None, "type"))
            continue
        for order, (f, k) in enumerate(REQUIRED.get(endpoint, [])):
            if f not in e or e[f] is None:
                out.append((2, pos, order, 0, f, "type"))
                continue
            ok = json_type(e[f]) == "string" if k == "text" else integer_of(e[f])[0]
            if not ok:
                out.append((2, pos, order, 0, f, "type"))
            elif f == LABEL[endpoint] and is_blank(e[f]):
                out.append((2, pos, order, 1, f, "blank"))
    if endpoint == "employees" and not lo <= len(elems) <= hi:
        out.append((3, None, 0, 0, None, "batch_size"))
    if endpoint == "employees":
        for pos, e in enumerate(elems):
            if not isinstance(e, dict):
                continue
            hd = e.get("hire_date")
            if json_type(hd) == "string" and request_ts(hd) is None:
                out.append((4, pos, 0, 0, "hire_date", "date"))
            for order, (f, ids, rule) in enumerate([("department_id", dept_ids, "department"), ("job_id", job_ids, "job")], 1):
                if f in e and e[f] is not None:
                    ok, value = integer_of(e[f])
                    if ok and value not in ids:
                        out.append((4, pos, order, 0, f, rule))
    return out


def _key(f):
    stage, pos, order, rule_order, field, rule = f
    return (stage, -1 if pos is None else pos, order, rule_order)


def first_failure(fails):
    return min(fails, key=_key) if fails else None


def inserts(requests, dept_ids, job_ids, next_ids: dict):
    """Inserted rows per table, as (table, request_id, pos, new_id, label, hire_date, dept, job)."""
    table_of = {"employees": "hired_employees", "departments": "departments", "jobs": "jobs"}
    ordered = sorted(requests, key=lambda r: (r["received_at"], r["request_id"]))
    counters = dict(next_ids)
    out = []
    for r in ordered:
        ep = r["endpoint"]
        if ep not in table_of or failures(ep, r["body"], dept_ids, job_ids):
            continue
        _, elems = body_kind(r["body"])
        t = table_of[ep]
        for pos, e in enumerate(elems):
            new_id = counters[t]
            counters[t] += 1
            if ep == "employees":
                out.append((t, r["request_id"], pos, new_id, e["name"], request_ts(e["hire_date"]),
                            integer_of(e["department_id"])[1], integer_of(e["job_id"])[1]))
            else:
                out.append((t, r["request_id"], pos, new_id, e[LABEL[ep]], None, None, None))
    return out
