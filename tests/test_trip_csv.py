"""Trip CSV uploads: the tests write their own small files, odd ones included."""

import pytest
from oracle import duck

from strata.plans import trip_csv as T
from strata.plans import trip_months
from strata.sinks.objects import write_object_files
from strata.sources.lines import read_numbered_lines
from strata.sources.tables import read_table

HEADER = "vendor_id,passenger_count,trip_distance,pickup_datetime,dropoff_datetime"
# Made-up uploads for the test: a standard file, a reordered one with CR line
# ends, a header-only file, a file with a bad header and one with dirty cells.
FILES = {
    "raw/a.csv": f"{HEADER}\n1,2,6.25,2024-01-04 07:05:30,2024-01-04 07:31:00\n2,0,0.75,2024-01-04 23:59:00,\n\n",
    "raw/b.csv": ("passenger_count,vendor_id,trip_distance,dropoff_datetime,pickup_datetime\r\n"
                  "3,1,2.0,2024-01-02 09:30:00,2024-01-02 09:00:00\r\n"),
    "raw/c.csv": f"{HEADER}\n",
    "raw/d.csv": "vendor,passengers\n1,2\n",
    "raw/e.csv": (f"{HEADER}\n1, 3 ,x,2024-01-03 08:00:00,2024-02-30 08:00:00\n"
                  "1,2147483647,1.0,2024-01-03 08:00:00,2024-01-03 08:10:00\n1,N/A,1.0\n1,-1,1,,\n"),
}


@pytest.fixture()
def bronze(spark, tmp_path):
    root = str(tmp_path / "bronze")
    df = spark.createDataFrame(list(FILES.items()), "path string, content string")
    write_object_files(df, root, "path", "content").count()
    return root


def test_rows_by_header_names(spark, bronze, tmp_path):
    rows = {(r["file_path"], r["line_no"]): tuple(r)[2:] for r in T.csv_trip_rows(spark, bronze).collect()}
    assert set(rows) == {("raw/a.csv", 2), ("raw/a.csv", 3), ("raw/b.csv", 2), ("raw/e.csv", 2),
                         ("raw/e.csv", 3), ("raw/e.csv", 4), ("raw/e.csv", 5)}
    assert rows[("raw/b.csv", 2)][:3] == (1, 3, 2.0)
    assert str(rows[("raw/b.csv", 2)][3])[:16] in ("2024-01-02 09:00", "2024-01-02 04:00")
    assert rows[("raw/e.csv", 2)][1:3] == (3, None) and rows[("raw/e.csv", 2)][4] is None
    assert rows[("raw/e.csv", 3)][1] == 2147483647
    assert rows[("raw/e.csv", 4)][1:] == (None, 1.0, None, None)
    silver = T.trips_csv_to_silver(spark, bronze, str(tmp_path / "lake"))
    assert sorted((r[0], r[1]) for r in silver.collect()) == [
        ("raw/a.csv", 2), ("raw/b.csv", 2), ("raw/e.csv", 2), ("raw/e.csv", 3)]


def test_large_file_is_read_in_parts(spark, tmp_path):
    """Every line keeps its number and header when one file is dealt to many tasks."""
    day = "2024-01-05 08:00:00"
    body = [f"{k % 5},{k % 7 - 1},{k}.5,{day},{day}" if k % 11 else "" for k in range(900)]
    # Made-up uploads: long files, one with a second header among its lines and one that never had any.
    files = {"long.csv": "\n".join([HEADER, *body]), "dir/other order.csv": "\r\n".join([",".join(reversed(HEADER.split(","))), *body[:400], HEADER, ""]),
             "none.csv": "\n".join(body), "short.csv": FILES["raw/e.csv"]}
    root = str(tmp_path / "bronze")
    write_object_files(spark.createDataFrame(list(files.items()), "path string, content string"), root, "path", "content").count()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        numbered = read_numbered_lines(spark, root, T.is_header)
        assert numbered.rdd.getNumPartitions() > 50
        got = sorted(map(tuple, numbered.select("file_path", "line_no", "line").collect()))
        rows = sorted(map(str, T.csv_trip_rows(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == sorted((path, no, line) for path, text in files.items()
                         for no, line in enumerate(text.removesuffix("\n").split("\n"), 1))
    assert rows == sorted(map(str, T.trip_rows_from_files(T.read_csv_files(spark, root)).collect()))


def test_etl_writes_headerless_csv(spark, bronze, tmp_path):
    out = {(r["vendor_id"], r["passenger_count"]): r["new_column"]
           for r in T.trips_csv_etl(spark, bronze, str(tmp_path / "lake")).collect()}
    assert out[(1, 2)] == 3 and out[(2, 0)] == 1 and out[(1, -1)] == 0
    assert out[(1, 2147483647)] is None and out[(1, None)] is None
    text = "".join(p.read_text() for p in (tmp_path / "lake" / "processed" / "trips").glob("part-*"))
    assert "vendor_id" not in text
    # A rerun replaces the output instead of adding to it.
    assert T.trips_csv_etl(spark, bronze, str(tmp_path / "lake")).count() == 7


def _lines(files):
    return [(p, i + 1, line) for p, text in files.items() for i, line in enumerate(text.split("\n")[:-1])]


def test_file_check_and_quarantine(spark):
    files = dict(FILES)
    files["raw/f.csv"] = FILES["raw/a.csv"]
    lines = spark.createDataFrame(
        [(p, n, line, "2024-01-0%d 00:00:00" % (2 if p == "raw/f.csv" else 1)) for p, n, line in _lines(files)],
        "file_path string, line_no int, line string, landed_at string").selectExpr(
        "file_path", "line_no", "line", "cast(landed_at as timestamp) as landed_at")
    check = {r["file_path"]: tuple(r)[2:] for r in T.trip_csv_file_check(lines).collect()}
    assert check["raw/a.csv"] == ("standard", 2, 0, None)
    assert check["raw/b.csv"] == ("reordered", 1, 0, None)
    assert check["raw/c.csv"] == ("standard", 0, 0, None)
    assert check["raw/d.csv"] == ("invalid", 1, 1, None)
    assert check["raw/e.csv"] == ("standard", 4, 2, None)
    assert check["raw/f.csv"] == ("standard", 2, 0, "raw/a.csv")
    q = {(r[0], r[1]): r[3] for r in T.trip_csv_quarantine_rows(lines).collect()}
    assert q == {("raw/d.csv", 2): "header", ("raw/e.csv", 2): "trip_distance",
                 ("raw/e.csv", 4): "field_count"}


def test_file_check_totals_on_upload_table(spark, data_root):
    d = f"{data_root}/odd"
    got = T.trip_csv_file_check(read_table(spark, d, "trip_csv_lines")).collect()
    _, rows = duck(d, "SELECT count(DISTINCT file_path), count(*) FILTER (WHERE line_no > 1 AND "
                      "regexp_replace(line, '\\r$', '') <> '') FROM trip_csv_lines")
    assert len(got) == rows[0][0]
    assert sum(r["data_lines"] for r in got) == rows[0][1]


def _python_check(lines):
    """Plain-Python statement of the upload rules: per-file summary and bad lines."""
    import re
    from datetime import datetime

    int_re, dec_re = re.compile(r"[+-]?[0-9]+"), re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")
    time_re = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

    def ok(name, cell):
        if name in ("vendor_id", "passenger_count"):
            return bool(int_re.fullmatch(cell)) and -2**31 <= int(cell) < 2**31
        if name == "trip_distance":
            return bool(dec_re.fullmatch(cell))
        if not time_re.fullmatch(cell):
            return False
        try:
            datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False

    files = {}
    for path, no, line in lines:
        files.setdefault(path, {})[no] = line[:-1] if line.endswith("\r") else line
    summary, bad = {}, {}
    for path, ls in files.items():
        names = ls.get(1, "").split(",")
        kind = ("standard" if ls.get(1) == HEADER else
                "reordered" if sorted(names) == sorted(HEADER.split(",")) and len(names) == 5 else "invalid")
        data = [(no, text) for no, text in sorted(ls.items()) if no > 1 and text != ""]
        nbad = 0
        for no, text in data:
            fields = text.split(",")
            if kind == "invalid":
                reason = "header"
            elif len(fields) != 5:
                reason = "field_count"
            else:
                reason = next((n for n, c in zip(names, fields) if c.strip(" ") and not ok(n, c.strip(" "))), None)
            if reason:
                bad[(path, no)] = reason
                nbad += 1
        summary[path] = (kind, len(data), nbad)
    return summary, bad


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_checks_match_python_rules(spark, data_root, tables):
    lines = read_table(spark, f"{data_root}/{tables}", "trip_csv_lines")
    rows = [(r["file_path"], r["line_no"], r["line"]) for r in lines.collect()]
    summary, bad = _python_check(rows)
    checked = T.trip_csv_file_check(lines).collect()
    got = {r["file_path"]: (r["header"], r["data_lines"], r["bad_lines"]) for r in checked}
    assert got == summary
    # copy_of: the earliest file (then smallest path) with the same lines, landed strictly earlier.
    content, landed = {}, {}
    for r in lines.collect():
        content.setdefault(r["file_path"], {})[r["line_no"]] = r["line"].removesuffix("\r")
        landed[r["file_path"]] = r["landed_at"]
    key = {p: tuple(sorted(ls.items())) for p, ls in content.items()}
    for r in checked:
        earlier = sorted((landed[p], p) for p in key if key[p] == key[r["file_path"]]
                         and landed[p] < landed[r["file_path"]])
        assert r["copy_of"] == (earlier[0][1] if earlier else None)
    q = {(r["file_path"], r["line_no"]): r["reason"] for r in T.trip_csv_quarantine_rows(lines).collect()}
    assert q == bad


def test_monthly_files_lose_nothing(spark, tmp_path):
    """Made-up lines: NULL beside empty text, white space, quotes, exact numbers and a file of another kind."""
    times = "2024-03-31T02:30:00.000001Z,,"
    rows = [f'7,,{times}2,0.30000000000000004,,"",1,2,,1.0E-300,-0.0,0.0,NaN," a ""b"", c",2024-04-01T00:00:00.000000Z',
            f"8,1,{times}0,1.0,1, N ,1,2,1,1.0,0.0,0.0,1.0,x,2024-04-01T00:00:00.000000Z", "",
            f"9,1,{times}1,1.0,1,,1,2,1,1.0,0.0,0.0,1.0,x,2024-04-01T00:00:00.000000Z"]
    files = {"raw/trips_2024-03.csv": "\n".join([trip_months.HEADER, *rows, ""]), "raw/other.csv": FILES["raw/a.csv"]}
    root = str(tmp_path / "bronze")
    write_object_files(spark.createDataFrame(list(files.items()), "path string, content string"), root, "path", "content").count()
    got = trip_months.monthly_trips_to_silver(spark, root, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["file_path"], r["line_no"], r["trip_id"]) for r in got] == [("raw/trips_2024-03.csv", 2, 7), ("raw/trips_2024-03.csv", 5, 9)]
    first = got[0]
    assert (first["store_and_fwd_flag"], got[1]["store_and_fwd_flag"]) == ("", None)
    assert (first["source_file"], first["trip_distance"], first["fare_amount"]) == (' a "b", c', 0.30000000000000004, 1e-300)
    assert first["vendor_id"] is None and first["total_amount"] != first["total_amount"]
    assert first["pickup_datetime"].microsecond == 1
