"""Reading folders of CSV exports written by the tests.

The file contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from hirelens.sources import csv_exports

HEADER = "Title,Company,Location,Type,Level,Yearsexp,Country,Skills"
DATA = [
    'Data Analyst,Acme,Cairo,Full Time,Entry Level,1-3 Yrs of Exp,Egypt,"SQL, Excel, Power BI"',
    'Developer,Acme,Giza,Full Time,Experienced,5+ Yrs of Exp,Egypt,"C++, C#, ASP.NET"',
    "Accountant,Birch,,Full Time,Manager,10-15 Yrs of Exp,Egypt,\"Accounting/Finance, EXCEL\"",
    'Sales Rep,Cedar," Cairo",Full Time,Entry Level,0-1 Yrs of Exp,Egypt,"Sales/Retail, sales"',
]


def write_folder(files: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="run-")
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    return root


def test_fields_edge_cases(spark):
    root = write_folder(
        {
            "a.csv": [
                "a,b,c",
                '1,,""',
                "3,short",
                "4,b,c,extra",
                "",
                "6, ,null",
                '2,"x ""q"", y",z',
            ]
        }
    )
    got = {r.line_no: r.fields for r in csv_exports.parse_records(csv_exports.read_export_folder(spark, root)).collect()}
    assert got == {
        1: ["1", None, None],
        2: ["3", "short"],
        3: ["4", "b", "c", "extra"],
        5: ["6", " ", "null"],
        6: ["2", 'x "q", y', "z"],
    }


def test_headers_and_ninth_column_do_not_change_values(spark):
    plain = write_folder({"x/p0.csv": [HEADER, *DATA]})
    renamed = write_folder({"x/p0.csv": ["a,b,c,d,e,f,g,h,Link", *[d + ",http://example.invalid/1" for d in DATA]]})
    a = csv_exports.load_exports(spark, plain).orderBy("posting_id").collect()
    b = csv_exports.load_exports(spark, renamed).orderBy("posting_id").collect()
    assert a == b
    assert [r.location for r in a] == ["Cairo", "Giza", None, " Cairo"]
    assert [r.min_year for r in a] == ["1", "5", "10", "0"]


def test_short_header_fails(spark):
    root = write_folder({"p.csv": ["a,b,c,d,e,f,g", DATA[0]]})
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_exports.load_exports(spark, root).collect()


def test_positions_follow_file_order_across_files_and_splits(spark):
    files = {
        "b.csv": [HEADER] + [f"T{i},C{i % 7},L,F,E,{i} Yrs,X,S" for i in range(3000)],
        "a.csv": [HEADER] + [f"A{i},C,L,F,E,1,X,S" for i in range(1500)] + [""] + ["A-last,C,L,F,E,1,X,S"],
    }
    root = write_folder(files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = csv_exports.read_export_folder(spark, root)
        assert lines.rdd.getNumPartitions() > 4
        got = csv_exports.record_positions(lines).orderBy("posting_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("a.csv", n) for n in range(1, 1501)] + [("a.csv", 1502)] + [("b.csv", n) for n in range(1, 3001)]
    assert [(r.file_name, r.line_no) for r in got] == want
    assert [r.posting_id for r in got] == list(range(len(want)))


def test_line_numbers_survive_splitting(spark):
    lines = [HEADER] + [f"T{i},C,L,F,E,{i},X,S" for i in range(2000)]
    root = write_folder({"p.csv": lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        got = csv_exports.read_export_folder(spark, root).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_no, r.line) for r in got] == list(enumerate(lines))


def test_malformed_records_are_reported_and_still_loaded(spark):
    root = write_folder({"p.csv": [HEADER, DATA[0], "Only,three,fields", DATA[1] + ",x,y"]})
    bad = csv_exports.malformed_records(csv_exports.read_export_folder(spark, root)).orderBy("line_no").collect()
    assert [(r.line_no, r.expected, r.found) for r in bad] == [(2, 8, 3), (3, 8, 10)]
    assert csv_exports.load_exports(spark, root).count() == 3


def test_unusual_file_names_and_long_fields(spark):
    long = "x" * 300_000 + '""'
    names = ["a b%.csv", "sub+/c+d é.csv"]
    root = write_folder({n: [HEADER, f'"{long}",Acme'] for n in names})
    rows = csv_exports.parse_records(csv_exports.read_export_folder(spark, root)).collect()
    assert sorted(r.file_name for r in rows) == names
    assert all(r.fields == ["x" * 300_000 + '"', "Acme"] for r in rows)


def test_hidden_files_are_an_error(spark):
    root = write_folder({"_x.csv": [HEADER, DATA[0]], "a.csv": [HEADER, DATA[1]]})
    with pytest.raises(ValueError, match="_x.csv"):
        csv_exports.read_export_folder(spark, root)


def test_files_are_read_for_lines_and_their_numbers_only(spark):
    root = write_folder({"a.csv": [HEADER, *DATA]})
    lines = csv_exports.read_export_folder(spark, root)
    plan = csv_exports.bind_fields(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") <= 2
    kept = csv_exports.load_exports(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" not in kept
