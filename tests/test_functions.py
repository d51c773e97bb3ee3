"""Column expressions on small literal inputs, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from hirebook.functions.csv import clean_field, field_count, split_raw
from hirebook.functions.dates import history_timestamp, request_timestamp
from hirebook.functions.numbers import is_whole_number_text, whole_long
from hirebook.functions.text import is_blank


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_long(spark):
    values = ["3", "5.0", "1e2", "-2", " 7 ", "+4", ".5e1", "abc", "", "3.5", "99999999999999999999",
              "1e400", None, "12.000", "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    got = _eval(spark, values, whole_long)
    assert got == [bf.whole_long(v) for v in values]
    assert got[:4] == [3, 5, 100, -2]
    assert got[7:11] == [None, None, None, None]


def test_numbers_are_decided_by_their_digits(spark):
    values = ["1e-30", "3.0000000000000000001", "1e22", "1e30", "123456789012345678901234.0", "0e-99", "1200e-2", "-0.0", "1e99999999999"]
    assert _eval(spark, values, whole_long) == [None, None, None, None, None, 0, 12, 0, None]
    assert _eval(spark, values, is_whole_number_text) == [False, False, True, True, True, True, True, True, False]


def test_request_dates(spark):
    accepted = ["2021-07-27", "2021-07-27T16:02:08", "2021-07-27T16:02:08Z", "2021-7-4", "2021-1-2T3:4:5Z"]
    rejected = ["2021-02-30", "2021-07-27 16:02:08", "2021-07-27T16:02:08.5Z", "2021-07-27T16:02:08+02:00",
                "2021", "0000-01-01", "", "2021-07-27\n", "21-07-27", "2021-07-27T24:00:00", "2021-13-01"]
    got = _eval(spark, accepted + rejected, request_timestamp)
    assert all(g is not None for g in got[: len(accepted)])
    assert all(g is None for g in got[len(accepted):])
    assert got[0] == dt.datetime(2021, 7, 27)
    assert got[2] == dt.datetime(2021, 7, 27, 16, 2, 8)
    assert got == [bf.request_ts(v) for v in accepted + rejected]


def test_history_dates(spark):
    values = ["2021-07-27", "2021-07-27T16:02:08Z", "2021-07-27 16:02:08", "2021-07-27T16:02:08.123456789Z",
              "2021-12-31T23:30:00-02:00", "2021-01-01T01:00:00+02:00", "27/07/2021", "2021-02-30", "words",
              "2021-7-4", "0000-01-01", "2021-07-27T16:02:08+25:00", "2021-07-27T16:02"]
    got = _eval(spark, values, history_timestamp)
    assert got == [bf.history_ts(v) for v in values]
    assert got[4] == dt.datetime(2022, 1, 1, 1, 30)
    assert got[5] == dt.datetime(2020, 12, 31, 23, 0)


def test_blank(spark):
    # The no-break space, file separators and tabs are made up for the test.
    values = ["", "  ", "\t\n", " ", "\x1c\x1f", " a ", "x", "　"]
    assert _eval(spark, values, is_blank) == [True, True, True, True, True, False, False, True]


@pytest.mark.parametrize(
    "line,delimiter",
    [
        ('1,a,x', ","), ('2,b', ","), ('3,c,x,y', ","), ('4,"d,e",', ","), ('5,a"b,c"d,z', ","),
        ('6,O"Neil,x', ","), ('"a""b",c', ","), ('"unterminated,x', ","), ('x;"y;z";w', ";"),
        ('a\t"b\tc"\td', "\t"), ('a "b c" d', " "), (',,', ","), ('"ab"cd,e', ","),
    ],
)
def test_field_split(spark, line, delimiter):
    df = spark.createDataFrame([(line,)], "v string")
    raw = df.select(split_raw(F.col("v"), delimiter).alias("f")).first().f
    assert raw == bf.split_raw(line, delimiter)
    assert df.select(field_count(F.col("v"), delimiter)).first()[0] == len(raw)
    cleaned = spark.createDataFrame([(f,) for f in raw], "v string").select(clean_field(F.col("v"))).collect()
    assert [r[0] for r in cleaned] == [bf.clean(f) for f in raw]


def test_field_split_examples(spark):
    assert bf.clean('"d,e"') == "d,e"
    assert len(bf.split_raw('5,a"b,c"d,z', ",")) == 4
    assert len(bf.split_raw('6,O"Neil,x', ",")) == 3
    assert bf.clean("NA") is None and bf.clean("na") == "na"


def test_iso_text(spark):
    from hirebook.functions.dates import iso_text

    got = _eval(spark, [dt.datetime(2021, 7, 4, 0, 0, 0), dt.datetime(2026, 6, 1, 9, 7, 5), None], iso_text,
                "timestamp")
    assert got == ["2021-07-04T00:00:00", "2026-06-01T09:07:05", None]
