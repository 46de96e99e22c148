"""CSV export lines: parsing rules, rejects and the export round trip."""

import datetime as dt
import re

import duckdb
import pytest
from loadwave.sources.csv_lines import accepted_readings, classify_lines, rejected_lines
from loadwave.sources.readings import LINES_SCHEMA
from tests.support import assert_same_rows, spark_rows

HEADERS = {"Local_time,Unit,RunNumber,MWSEL", "Local_Time,Unit,RunNumber,MWSEL"}
MISSING = {"", "NaN", "nan", "NULL", "n/a"}


def parse_line_by_hand(lines_of_file):
    """Plain-Python statement of the parsing rules for the lines of one file."""
    out = []
    texts = {}
    for no, line in lines_of_file:
        t = line[:-1] if line.endswith("\r") else line
        if no == 1 and t.startswith("﻿"):
            t = t[1:]
        texts[no] = t
    header_ok = texts.get(1) in HEADERS
    for no, line in lines_of_file:
        t = texts[no]
        if not header_ok:
            out.append(("reject", no, line, "bad_header", None))
            continue
        if t == "" or t in HEADERS:
            continue
        fields = t.split(",")
        if len(fields) != 4:
            out.append(("reject", no, line, "field_count", None))
            continue
        fields = [f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f for f in fields]
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", fields[0])
        try:
            ts = dt.datetime(*map(int, m.groups())) if m else None
        except ValueError:
            ts = None
        if ts is None:
            out.append(("reject", no, line, "bad_time", None))
            continue
        if not re.fullmatch(r"[+-]?\d+", fields[2]) or not (-(2**63) <= int(fields[2]) < 2**63):
            out.append(("reject", no, line, "bad_run", None))
            continue
        v = fields[3]
        if v in MISSING:
            value = None
        elif re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v):
            value = float(v)
        else:
            out.append(("reject", no, line, "bad_value", None))
            continue
        out.append(("data", no, line, None, (ts, fields[1], int(fields[2]), value)))
    return out


def _by_hand(rows):
    files = {}
    for name, no, line in rows:
        files.setdefault(name, []).append((no, line))
    accepted, rejects = [], []
    for name, lines in files.items():
        for kind, no, line, reason, parsed in parse_line_by_hand(sorted(lines)):
            if kind == "data":
                accepted.append((name, no, *parsed))
            else:
                rejects.append((name, no, line, reason))
    return accepted, rejects


# Made-up export files exercising every rule.
MADE_UP = [
    ("a.csv", 1, "﻿Local_time,Unit,RunNumber,MWSEL\r"),
    ("a.csv", 2, "2025-01-03 00:00:01,U1,1,10.5\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, "Local_time,Unit,RunNumber,MWSEL"),
    ("a.csv", 5, '2025-01-03 00:00:02,"U1",1,NaN'),
    ("a.csv", 6, "2025-01-03 00:00:03, U1 ,1,"),
    ("a.csv", 7, "2025-01-03 00:00:04,U1,1,12,5"),
    ("a.csv", 8, "2025/01/03 00:00:05,U1,1,1.0"),
    ("a.csv", 9, "2025-13-03 00:00:06,U1,1,1.0"),
    ("a.csv", 10, "2025-01-03 00:00:07,U1,x,1.0"),
    ("a.csv", 11, "2025-01-03 00:00:08,U1,1,#VALUE!"),
    ("a.csv", 12, "2025-01-03 00:00:09,U1,1,n/a"),
    ("a.csv", 13, "2025-01-03 00:00:10,U1,1,5.0,extra"),
    ("a.csv", 14, "2025-01-03 00:00:1"),
    ("a.csv", 15, "2025-02-30 00:00:11,U1,1,1.0"),
    ("a.csv", 16, "2025-01-03 00:00:12,U1,2,1.2.3"),
    ("a.csv", 17, "﻿Local_time,Unit,RunNumber,MWSEL"),
    ("a.csv", 18, "2025-01-03 10:00:60,U1,1,1.0"),
    ("a.csv", 19, "0000-01-03 10:00:00,U1,1,1.0"),
    ("b.csv", 1, "time,unit,run,load"),
    ("b.csv", 2, "2025-01-03 00:00:01,U2,1,10.5"),
    ("b.csv", 3, ""),
    ("c.csv", 1, "Local_Time,Unit,RunNumber,MWSEL"),
    ("c.csv", 2, "2025-01-04 23:59:59,U3,7,-0.25\r\r"),
    ("c.csv", 3, "2025-01-04 23:59:59,U3,7,-999.0\r"),
]


def test_made_up_lines(spark):
    lines = spark.createDataFrame(MADE_UP, LINES_SCHEMA)
    classified = classify_lines(lines)
    accepted = spark_rows(accepted_readings(classified))[1]
    rejects = spark_rows(rejected_lines(classified))[1]
    want_acc, want_rej = _by_hand(MADE_UP)
    assert_same_rows(accepted, want_acc)
    assert_same_rows(rejects, want_rej)
    reasons = {(r[0], r[1]): r[3] for r in rejects}
    assert reasons[("a.csv", 7)] == "field_count"
    assert reasons[("a.csv", 8)] == "bad_time"
    assert reasons[("a.csv", 9)] == "bad_time"
    assert reasons[("a.csv", 15)] == "bad_time"
    assert reasons[("a.csv", 10)] == "bad_run"
    assert reasons[("a.csv", 11)] == "bad_value"
    assert reasons[("a.csv", 17)] == "bad_time"
    assert reasons[("a.csv", 18)] == "bad_time" and reasons[("a.csv", 19)] == "bad_time"
    assert reasons[("b.csv", 2)] == "bad_header" and reasons[("b.csv", 3)] == "bad_header"
    units = {r[1]: r[3] for r in accepted}
    assert units[6] == " U1 " and units[5] == "U1"
    # Only one trailing carriage return is removed; the second one spoils the value.
    assert reasons[("c.csv", 2)] == "bad_value"
    assert [r[5] for r in accepted if r[0] == "c.csv"] == [-999.0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_lines_match_hand_parser(spark, data_root, folder):
    path = f"{data_root}/{folder}/reading_lines.parquet"
    rows = duckdb.execute(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()
    lines = spark.read.parquet(path)
    classified = classify_lines(lines)
    want_acc, want_rej = _by_hand(rows)
    assert_same_rows(spark_rows(accepted_readings(classified))[1], want_acc)
    assert_same_rows(spark_rows(rejected_lines(classified))[1], want_rej)
    kinds = classified.groupBy().count().collect()[0][0]
    assert kinds == len(rows)
