"""The landing CSV parser against a plain Python reading of the same rules."""

import pandas as pd
import pytest

from basketry.plans import landing
from basketry.schemas import LINE_COLUMNS
from basketry.sources.landing import HeaderError, parse_landing_lines

from helpers import bag


def parse_fields(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] or None)
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def expected_rows(pdf):
    out = []
    for name, g in pdf.groupby("file_name"):
        g = g.sort_values("line_no")
        head = g[g.line_no == 1].line.iloc[0]
        head = head[:-1] if head.endswith("\r") else head
        head = head[1:] if head.startswith("﻿") else head
        names = parse_fields(head)
        for _, r in g[g.line_no > 1].iterrows():
            line = r.line[:-1] if r.line.endswith("\r") else r.line
            fields = parse_fields(line)
            if line == "":
                status = "blank"
            elif line == head:
                status = "header"
            elif fields is None or len(fields) != 8:
                status = "malformed"
            else:
                status = "ok"
            vals = [fields[names.index(c)] for c in LINE_COLUMNS] if status == "ok" else [None] * 8
            out.append((name, int(r.line_no), status, *vals))
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_parser_matches_plain_reading(spark, request, which):
    tables = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{tables}/landing_lines.parquet")
    got = landing.read_landing_csv(spark, tables)
    assert bag(got.collect()) == bag(expected_rows(pdf))


def test_quoting_rules(spark):
    # Made-up landing lines covering each quoting case.
    header = ",".join(["Country"] + LINE_COLUMNS[:-1])
    lines = [
        ("f", 1, "﻿" + header + "\r"),
        ("f", 2, 'Chile,1,2,"7"" FRAME, OAK",4,5,,8\r'),
        ("f", 3, 'Peru,1,2,"",4,5,6,7'),
        ("f", 4, 'Peru,1,2,"open,4,5,6,7'),
        ("f", 5, 'Peru,1,2,"x"y,4,5,6,7'),
        ("f", 6, "Peru,1,2,3"),
        ("f", 7, ""),
        ("f", 8, header),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in parse_landing_lines(df).collect()}
    assert rows[2].status == "ok" and rows[2].Description == '7" FRAME, OAK' and rows[2].UnitPrice is None
    assert rows[2].Country == "Chile" and rows[2].InvoiceNo == "1"
    assert rows[3].Description == ""
    assert [rows[i].status for i in (4, 5, 6, 7, 8)] == ["malformed", "malformed", "malformed", "blank", "header"]


def test_refuses_other_columns(spark):
    df = spark.createDataFrame([("g", 1, "a,b,c"), ("g", 2, "1,2,3")], "file_name string, line_no long, line string")
    with pytest.raises(HeaderError):
        parse_landing_lines(df).collect()
