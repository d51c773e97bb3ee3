"""Headerless history files on small hand-made lines."""

from __future__ import annotations

from hirebook.plans import history_load as hl
from hirebook.schemas import LOAD_MANIFEST, SOURCE_LINES

HEADERS = ["a", "b", "c"]


def _scan(spark, files):
    manifest = spark.createDataFrame([(name, "jobs", HEADERS) for name in files], LOAD_MANIFEST)
    lines = spark.createDataFrame(
        [(name, i + 1, text) for name, rows in files.items() for i, text in enumerate(rows)], SOURCE_LINES)
    return hl.scan_history(manifest, lines)


def test_width_rules_and_skipped_files(spark):
    # Made-up lines covering kept, padded, dropped, blank and quoted cases.
    files = {
        "mixed.csv": ["1,a,x", "2,b", "3,c,x,y", "", '4,"d,e",', '5,a"b,c"d,z', '6,O"Neil,x'],
        "colon.csv": ["1:a:x", "2:b:y"],
        "empty.csv": [],
        "semi.csv": ['"x;y";2;3', "a;b;c;d"],
    }
    scan = _scan(spark, files)
    delims = {r.file_name: r.delimiter for r in scan.delimiters.collect()}
    assert delims == {"mixed.csv": ",", "colon.csv": None, "empty.csv": None, "semi.csv": ";"}
    kept = {(r.file_name, r.line_no): list(r.fields) for r in scan.kept.collect()}
    assert kept == {
        ("mixed.csv", 1): ["1", "a", "x"],
        ("mixed.csv", 2): ["2", "b", None],
        ("mixed.csv", 5): ["4", "d,e", None],
        ("mixed.csv", 7): ["6", 'O"Neil', "x"],
        ("semi.csv", 1): ["x;y", "2", "3"],
    }
    dropped = {(r.file_name, r.line_no, r.field_count) for r in scan.dropped.collect()}
    assert dropped == {("mixed.csv", 3, 4), ("mixed.csv", 6, 4), ("semi.csv", 2, 4)}
    status = {r.file_name: (r.status, r.rows_kept, r.lines_dropped) for r in hl.load_status(scan).collect()}
    assert status == {"mixed.csv": ("staged", 4, 2), "colon.csv": ("skipped", 0, 0),
                      "empty.csv": ("skipped", 0, 0), "semi.csv": ("staged", 1, 1)}


def test_header_looking_first_line_is_data_and_tokens_are_null(spark):
    scan = _scan(spark, {"f.csv": ["a,b,c", "NA,null,na", '"",x,"NULL"']})
    kept = {r.line_no: list(r.fields) for r in scan.kept.collect()}
    assert kept == {1: ["a", "b", "c"], 2: [None, None, "na"], 3: [None, "x", None]}
    staged = {r.row_no: r.text for r in hl.staged_text(scan).collect()}
    assert staged == {0: "a,b,c", 1: "a,b,c", 2: ",,na", 3: ",x,"}
