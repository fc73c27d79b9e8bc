import datetime as dt
import os
import sqlite3
import tempfile

import pytest
from pyspark.sql import functions as F

from curul.plans.loading import plenary_calendar
from curul.functions.markdown import markdown_to_html
from curul.operators.filters import rename_by_dictionary, rename_columns
from curul.operators.joins import cascade_changes
from curul.sources.csv import read_csv_positional, validate
from curul.sources.sheets import apply_column_types, load_workbook, read_sheet
from curul.sources.sqlite import read_sqlite, rowid_ranges


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_positional_csv_keeps_null_and_empty_apart(spark):
    d = tempfile.mkdtemp()
    # header names differ from the schema on purpose: fields bind by position
    p = _write(os.path.join(d, "x.csv"), 'a,b,c\r\n1,,x\r\n2,"",y\r\n')
    df = read_csv_positional(spark, p, "id int, name string, tag string, extra string", ["id", "name", "tag"], {"extra": "z"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, None, "x", "z"), (2, "", "y", "z")]


def test_positional_csv_fails_on_bad_row(spark):
    d = tempfile.mkdtemp()
    p = _write(os.path.join(d, "x.csv"), "a,b\r\n1,ok\r\nnot-a-number,bad\r\n")
    df = read_csv_positional(spark, p, "id int, name string")
    with pytest.raises(Exception):
        validate(df)


def test_sheet_reads_a_to_z_and_pads(spark):
    d = tempfile.mkdtemp()
    header = ",".join(f"c{i}" for i in range(30))
    p = _write(os.path.join(d, "tab.csv"), f"{header}\n1\n" + ",".join(str(i) for i in range(30)) + "\n,2\n")
    df = read_sheet(spark, p)
    assert len(df.columns) == 26
    rows = [tuple(r)[:3] for r in df.collect()]
    assert sorted(rows, key=str) == sorted([("1", None, None), ("0", "1", "2"), (None, "2", None)], key=str)


def test_column_types_by_name_whatever_the_table(spark):
    df = spark.createDataFrame([("1", "x"), ("oops", None)], "n string, t string")
    typed, spec = apply_column_types(df, {"n": ("integer", False), "t": ("text", False)})
    assert [r["n"] for r in typed.collect()] == [1, None]
    assert spec == {"n": {"type": "int", "nullable": False}, "t": {"nullable": False}}


def test_workbook_loads_enabled_tabs_and_checks_keys(spark):
    d = tempfile.mkdtemp()
    _write(os.path.join(d, "tables.csv"), "table,primary_key,enabled\ngroup,id,TRUE\nseat,id,TRUE\nold,id,FALSE\nmissing,id,TRUE\n")
    _write(os.path.join(d, "column_type.csv"), "column,sql_type,nullable\nid,integer,FALSE\n")
    _write(os.path.join(d, "markdown.csv"), "table,column\ngroup,note\n")
    _write(os.path.join(d, "foreign_keys.csv"), "table,column,parent_table,parent_column\nseat,group_id,group,id\n")
    _write(os.path.join(d, "group.csv"), 'id,note\n1,"# Title\n\n**bold** text"\n1,plain\n')
    _write(os.path.join(d, "seat.csv"), "id,group_id\n1,1\n2,9\n")
    _write(os.path.join(d, "old.csv"), "id\n1\n")
    tables, report = load_workbook(spark, d, markdown=True)
    assert set(tables) == {"group", "seat"}
    bad = {(r["check"], r["table"]): r["violations"] for r in report.collect() if r["violations"]}
    assert bad == {("primary_key", "group"): 2, ("foreign_key", "seat"): 1}
    notes = sorted(r["note"] for r in tables["group"].collect())
    assert notes == ["<h1>Title</h1>\n<p><strong>bold</strong> text</p>", "<p>plain</p>"]


def test_markdown_subset(spark):
    df = spark.createDataFrame([("*a* and [b](http://x) <c>",), (None,)], "t string")
    got = [r[0] for r in df.select(markdown_to_html(F.col("t"))).collect()]
    assert got == ['<p><em>a</em> and <a href="http://x">b</a> &lt;c&gt;</p>', None]


def test_sqlite_round_trip(spark):
    d = tempfile.mkdtemp()
    rows = [(i, f"n{i}", i * 0.5 if i % 3 else None) for i in range(1, 301)]
    for k in range(3):
        with sqlite3.connect(os.path.join(d, f"f{k}.sqlite")) as con:
            con.execute("CREATE TABLE t (id INTEGER, name TEXT, v REAL)")
            con.executemany("INSERT INTO t VALUES (?, ?, ?)", [r for r in rows if r[0] % 3 == k])
            if k == 0:
                con.execute("CREATE TABLE other (x TEXT)")
    df = read_sqlite(spark, os.path.join(d, "*.sqlite"), "t", rows_per_partition=40)
    assert df.rdd.getNumPartitions() > 3
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)
    assert read_sqlite(spark, os.path.join(d, "*.sqlite"), "other").count() == 0


def test_sqlite_ranges_follow_the_rows_and_not_the_ids(spark, tmp_path):
    ids = [-5, *range(1, 1001), 10**6, 2**62]
    with sqlite3.connect(tmp_path / "gaps.sqlite") as con:
        con.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, flag BOOLEAN, price NUMERIC, name TEXT)")
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", [(i, i % 2 if i % 3 else None, 1.5, "x" * 20) for i in ids])
        ranges = rowid_ranges(con, "t", 300)
        assert len(ranges) < 12 and all(sum(lo <= i <= hi for i in ids) <= 300 for lo, hi in ranges)
        assert all(sum(lo <= i <= hi for lo, hi in ranges) == 1 for i in ids)
    rows = read_sqlite(spark, str(tmp_path / "*.sqlite"), "t", rows_per_partition=300).collect()
    assert {tuple(r) for r in rows} == {(i, bool(i % 2) if i % 3 else None, "1.5", "x" * 20) for i in ids} and len(rows) == len(ids)


def test_rename_is_simultaneous_and_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out, n = rename_columns(df, {"a": "b", "b": "c"})
    assert out.columns == ["b", "c"] and n == 2
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "x", "b": "x"})
    ds, cols, tabs = rename_by_dictionary({"t": df}, {"a": "alpha"}, {"t": "table_t"})
    assert list(ds) == ["table_t"] and cols == 1 and tabs == 1


def test_cascade_over_levels_and_cycles(spark):
    """Parties led by members, members of parties who vouch for one another, their papers, and notes on papers."""
    make = spark.createDataFrame
    data = {
        "party": make([("A", 1), ("B", 3), ("C", 5), ("D", None)], "code string, leader int"),
        "member": make([(1, "A", None), (2, "A", 1), (3, "B", 2), (4, "B", None), (5, "C", None), (6, "C", 5), (7, None, 6)], "id int, party string, vouches int"),
        "paper": make([(10, 1), (11, 3), (12, 6), (13, None), (14, 7)], "no int, author int"),
        "note": make([(10, "x"), (11, "y"), (12, "z"), (12, "z"), (None, "w")], "paper int, text string"),
    }
    fks = [("party", "leader", "member", "id"), ("member", "party", "party", "code"), ("member", "vouches", "member", "id"),
           ("paper", "author", "member", "id"), ("note", "paper", "paper", "no")]
    rows = lambda frames: {n: sorted(map(tuple, df.collect()), key=str) for n, df in frames.items()}
    left = rows(cascade_changes(data, fks, deleted={"party": make([("A",)], "code string")}))
    # A's members go, then 3 whom they vouched for, then B which 3 leads, with all its members
    assert left == {
        "party": [("C", 5), ("D", None)], "member": [(5, "C", None), (6, "C", 5), (7, None, 6)],
        "paper": [(12, 6), (13, None), (14, 7)], "note": [(12, "z"), (12, "z"), (None, "w")],
    }
    swapped = make([(5, 6), (6, 5)], "old int, new int")
    moved = rows(cascade_changes(data, fks, deleted={"party": make([("A",)], "code string")}, rekeyed={"member": swapped}))
    assert moved["party"] == [("C", 6), ("D", None)] and moved["paper"] == [(12, 5), (13, None), (14, 7)]
    assert moved["member"] == [(5, "C", 6), (6, "C", None), (7, None, 5)]


def test_cascade_deletes_down_two_levels(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    child = spark.createDataFrame([(10, 1), (20, 2), (30, None)], "cid int, pid int")
    grand = spark.createDataFrame([(10,), (20,), (20,)], "cid int")
    fks = [("child", "pid", "parent", "id"), ("grand", "cid", "child", "cid")]
    gone = spark.createDataFrame([(2,)], "id int")
    out = cascade_changes({"parent": parent, "child": child, "grand": grand}, fks, deleted={"parent": gone})
    assert sorted(r["id"] for r in out["parent"].collect()) == [1, 3]
    assert sorted((r["cid"], r["pid"]) for r in out["child"].collect()) == [(10, 1), (30, None)]
    assert sorted(r["cid"] for r in out["grand"].collect()) == [10]
    moved = cascade_changes({"parent": parent, "child": child, "grand": grand}, fks,
                            rekeyed={"parent": spark.createDataFrame([(1, 7)], "old int, new int")})
    assert sorted(r["pid"] for r in moved["child"].collect() if r["pid"] is not None) == [2, 7]


def test_csv_by_header_keeps_text_as_it_stands(spark, tmp_path):
    # invented rows with everything that a careless CSV reader would alter
    (tmp_path / "days.csv").write_bytes(
        'period,legislature,date\n"007"," a, ""b""\nñ ","2021-07-27"\n1.50,,27/07/2021\n"","x\\",soon\n'.encode()
    )
    rows = [tuple(r) for r in plenary_calendar(spark, str(tmp_path / "days.csv")).collect()]
    day = dt.date(2021, 7, 27)
    assert rows == [("007", ' a, "b"\nñ ', day), ("1.50", None, day), (None, "x\\", None)]
