"""Headerless delimited text, parsed with column expressions.

A line's fields are found with one regular expression per candidate
delimiter: a field starts at the line start or after a delimiter and is
either a quoted span (a double quote at the start of the field up to the next
double quote that is not doubled) followed by plain text, or plain text.
``regexp_extract_all`` returns the fields, so the field count is the number
of delimiters outside quoted spans plus one.  The expressions run inside
whole-stage code generation and never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate delimiters, in the order they are tried: comma, semicolon, tab,
# space.  A colon is never a candidate.
CANDIDATE_DELIMITERS = [",", ";", "\t", " "]

# Field values read as missing, as the history loader always has.
NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_QUOTED_SPAN = r'"(?:[^"]++|"")*+(?:"|\z)'


def field_pattern(delimiter: str) -> str:
    """The regular expression that matches each field under ``delimiter``."""
    d = "\\t" if delimiter == "\t" else delimiter
    return rf"(?<=^|{d})(?:{_QUOTED_SPAN})?[^{d}]*+"


def split_raw(text: Column, delimiter: str) -> Column:
    """Raw fields of a line (quotes still in place) under one delimiter."""
    return F.regexp_extract_all(text, F.lit(field_pattern(delimiter)), F.lit(0))


def split_by(text: Column, delimiter: Column) -> Column:
    """Raw fields under a per-row delimiter, one constant pattern per branch."""
    out = None
    for d in CANDIDATE_DELIMITERS:
        branch = split_raw(text, d)
        out = F.when(delimiter == d, branch) if out is None else out.when(delimiter == d, branch)
    return out


def field_count(text: Column, delimiter: str) -> Column:
    return F.size(split_raw(text, delimiter))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and undouble the quotes inside.

    Text after the closing quote is kept; a quote that does not start the
    field is literal.
    """
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)', 1), '""', '"')
    rest = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"?(.*)\z', 1)
    return F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)


def clean_field(field: Column) -> Column:
    """Unquote a field, then map empty text and the null tokens to null."""
    value = unquote(field)
    return F.when((value == "") | value.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def csv_quote(value: Column) -> Column:
    """Write one value for comma-separated output.

    Values holding a comma, a double quote, a carriage return or a line feed
    are enclosed in double quotes with inner quotes doubled; others are bare.
    Null becomes an empty field.
    """
    needs = value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(value), F.lit(""))
