"""Parse landing-folder CSV text, one line per row, binding fields by each file's header.

The input is a DataFrame of (file_name, line_no, line): the landing files
split into lines. Parsing is a handful of built-in string and array
expressions, so every line is parsed where it lies, in parallel, and a bad
line is quarantined with its file name and line number instead of failing the
load or shifting columns.

Rules: line 1 of a file is its header; one leading byte-order mark is removed
from it and one trailing carriage return from every line. Fields split on
commas outside quotes; a field that starts with a double quote runs to the
next lone quote, doubled quotes inside stand for one, and the closing quote
must be followed by a comma or the line end. An unquoted empty field is NULL,
a quoted empty field is an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import INT_TEXT, NUMBER_TEXT, parse_invoice_date
from basketry.schemas import LINE_COLUMNS

_QUOTED = r'"(?:[^"]|"")*+"'
_UNQUOTED = r'[^,"][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# A whole well-formed line: fields separated by commas.
LINE_SHAPE = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field and the comma in front of it (the line is parsed with a comma prepended).
FIELD_AFTER_COMMA = f",({_QUOTED}|{_UNQUOTED}|)"


class HeaderError(ValueError):
    """A landing file's header does not name exactly the expected columns."""


def split_fields(line: Column) -> Column:
    """array<string> of the unquoted fields of a well-formed line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    return F.transform(
        raw,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )


def _strip_line(line_no: Column, line: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text and header field names."""
    head = lines.filter(F.col("line_no") == 1).select("file_name", _strip_line(F.col("line_no"), F.col("line")).alias("_header"))
    return head.select("file_name", "_header", split_fields(F.col("_header")).alias("_names"))


def check_headers(headers: DataFrame, columns: list[str] = LINE_COLUMNS) -> None:
    """Refuse files whose header names other columns (at most five are named in the error)."""
    expected = F.array_sort(F.array(*[F.lit(c) for c in columns]))
    bad = headers.filter(~F.coalesce(F.array_sort("_names") == expected, F.lit(False)))
    sample = [r.file_name for r in bad.select("file_name").limit(5).collect()]
    if sample:
        raise HeaderError(f"landing files with a header naming other columns: {sample}")


def parse_landing_lines(lines: DataFrame, columns: list[str] = LINE_COLUMNS, check: bool = True) -> DataFrame:
    """One row per non-header-position line: file_name, line_no, status and the text fields.

    status is 'blank', 'header' (a repeat of the file's header), 'malformed'
    (unparseable or not exactly len(columns) fields) or 'ok'; fields are NULL
    unless the status is 'ok'. The header table has one row per file, so the
    join normally runs as a broadcast (AQE sizes it at run time).
    """
    headers = file_headers(lines)
    if check:
        check_headers(headers, columns)
    body = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", _strip_line(F.col("line_no"), F.col("line")).alias("_line")
    )
    joined = body.join(headers, "file_name", "left")
    fields = split_fields(F.col("_line"))
    well_formed = F.col("_line").rlike(LINE_SHAPE)
    status = (
        F.when(F.col("_line") == "", "blank")
        .when(F.col("_line") == F.col("_header"), "header")
        .when(~well_formed | (F.size(fields) != len(columns)), "malformed")
        .otherwise("ok")
    )
    tagged = joined.select("file_name", "line_no", "_names", status.alias("status"), F.when(status == "ok", fields).alias("_f"))
    return tagged.select(
        "file_name",
        "line_no",
        "status",
        *[
            F.try_element_at("_f", F.array_position("_names", F.lit(c)).cast("int")).alias(c)
            for c in columns
        ],
    )


INT_ONLY = r"^[+-]?[0-9]+\z"


def infer_text_types(parsed_ok: DataFrame, columns: list[str] = LINE_COLUMNS) -> DataFrame:
    """Per column: the narrowest of int, bigint, double, timestamp that every non-null value fits."""
    stacked = parsed_ok.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("s")
    ).select("s.column_name", "s.v")
    v = F.col("v")
    fits_int = v.rlike(INT_ONLY) & v.try_cast("int").isNotNull()
    fits_long = v.rlike(INT_ONLY) & v.try_cast("bigint").isNotNull()
    fits_double = v.rlike(NUMBER_TEXT)
    fits_ts = parse_invoice_date(v).isNotNull()

    def every(c: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(v.isNotNull(), c)), F.lit(True))

    per = stacked.groupBy("column_name").agg(
        every(fits_int).alias("_i"),
        every(fits_long).alias("_l"),
        every(fits_double).alias("_d"),
        every(fits_ts).alias("_t"),
        F.count(v).alias("non_null"),
        F.count_distinct(v).alias("distinct_values"),
    )
    dtype = (
        F.when(F.col("_i"), "int").when(F.col("_l"), "bigint").when(F.col("_d"), "double").when(F.col("_t"), "timestamp").otherwise("string")
    )
    return per.select("column_name", dtype.alias("data_type"), "non_null", "distinct_values")


__all__ = ["HeaderError", "INT_TEXT", "infer_text_types", "parse_landing_lines", "split_fields"]
