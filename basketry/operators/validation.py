"""Column rules, the accepted/rejected split, canonical typing and de-duplication.

A line is checked once: `tag_reasons` adds the list of failed rules, and both
sides of the split are filters on that one column, so they are exact
complements and no line is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import (
    fixed_width_int,
    int_fraction_is_zero,
    lenient_int,
    parse_invoice_date,
    parse_price,
)
from basketry.schemas import COUNTRY_WIDTH, DESCRIPTION_WIDTH, LINE_COLUMNS, RULES


def _not_null_within(c: str, width: int) -> Column:
    return F.coalesce(F.length(F.col(c)) <= F.lit(width), F.lit(False))


def parsed_values() -> dict[str, Column]:
    """What the texts of a line stand for, under names of their own; NULL where a text has no such value."""
    return {
        "_InvoiceNo": lenient_int("InvoiceNo"),
        "_StockCode": lenient_int("StockCode"),
        "_Quantity": lenient_int("Quantity"),
        "_whole_quantity": int_fraction_is_zero("Quantity"),
        "_InvoiceDate": parse_invoice_date("InvoiceDate"),
        "_UnitPrice": parse_price("UnitPrice"),
        "_CustomerID": lenient_int("CustomerID"),
    }


def with_parsed_values(raw: DataFrame) -> DataFrame:
    """Every raw line with its parsed values.

    As the row of a generator they are computed once for each line, whatever
    the number of later filters and columns that use them.
    """
    return raw.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in parsed_values().items()]))))


def _has_width(value: Column, width: int) -> Column:
    return F.coalesce(F.length(value.cast("string")) == F.lit(width), F.lit(False))


def full_rules(values: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """The eight column rules, in reason order. Each is never NULL."""
    values = parsed_values() if values is None else values
    return {
        "invoice_no": _has_width(values["_InvoiceNo"], 6),
        "stock_code": _has_width(values["_StockCode"], 5),
        "description": _not_null_within("Description", DESCRIPTION_WIDTH),
        "quantity": values["_Quantity"].isNotNull() & values["_whole_quantity"],
        "invoice_date": values["_InvoiceDate"].isNotNull(),
        "unit_price": values["_UnitPrice"].isNotNull(),
        "customer_id": _has_width(values["_CustomerID"], 5),
        "country": _not_null_within("Country", COUNTRY_WIDTH),
    }


def legacy_rules() -> dict[str, Column]:
    """The seven checks of legacy loads: Description only not NULL, any fraction
    of Quantity accepted, Country not checked."""
    return {
        "invoice_no": fixed_width_int("InvoiceNo", 6),
        "stock_code": fixed_width_int("StockCode", 5),
        "description": F.col("Description").isNotNull(),
        "quantity": lenient_int("Quantity").isNotNull(),
        "invoice_date": parse_invoice_date("InvoiceDate").isNotNull(),
        "unit_price": parse_price("UnitPrice").isNotNull(),
        "customer_id": fixed_width_int("CustomerID", 5),
    }


def names_where(conditions: Mapping[str, Column]) -> Column:
    """array<string> of the names whose condition holds, in the given order.

    A concat of one- or zero-element arrays: unlike a filter with a lambda it
    is code-generated, so the conditions stay in whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in conditions.items()])


def reasons_column(rules: Mapping[str, Column] | None = None) -> Column:
    """array<string> of the names of the failed rules, in rule order; empty if none failed."""
    rules = full_rules() if rules is None else rules
    return names_where({name: ~ok for name, ok in rules.items()})


def tag_reasons(raw: DataFrame, rules: Mapping[str, Column] | None = None, keep_values: bool = False) -> DataFrame:
    """Every raw line with a `reasons` column; repeats kept.

    With `keep_values` the parsed values stay beside it, and `to_typed` uses them.
    """
    if rules is not None:
        return raw.withColumn("reasons", reasons_column(rules))
    parsed = with_parsed_values(raw)
    tagged = parsed.withColumn("reasons", reasons_column(full_rules(_kept_values())))
    return tagged if keep_values else tagged.drop(*_kept_values())


def _kept_values() -> dict[str, Column]:
    return {name: F.col(name) for name in parsed_values()}


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.size("reasons") == 0)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.size("reasons") > 0)


def typed_columns(values: Mapping[str, Column] | None = None) -> list[Column]:
    """Typed, canonical versions of the eight line columns (for accepted lines)."""
    values = parsed_values() if values is None else values
    return [
        values["_InvoiceNo"].cast("string").alias("InvoiceNo"),
        values["_StockCode"].cast("string").alias("StockCode"),
        F.col("Description"),
        values["_Quantity"].alias("Quantity"),
        values["_InvoiceDate"].alias("InvoiceDate"),
        values["_UnitPrice"].alias("UnitPrice"),
        values["_CustomerID"].cast("string").alias("CustomerID"),
        F.col("Country"),
    ]


def to_typed(accepted_lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = ["batch_id"] if extra is None else extra
    values = _kept_values() if set(parsed_values()) <= set(accepted_lines.columns) else None
    return accepted_lines.select(*typed_columns(values), *extra)


def dedupe(typed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of the batch and the eight typed columns.

    Repeats inside a batch collapse; the same line in two batches stays twice.
    Planned as a partial (map-side) plus final hash aggregate on the full row.
    """
    cols = LINE_COLUMNS + ["batch_id"] if cols is None else cols
    return typed.dropDuplicates(cols)


def clean_rows(raw: DataFrame, dedupe_lines: bool = True) -> DataFrame:
    """Typed, canonical, de-duplicated accepted lines of every batch in `raw`."""
    typed = to_typed(accepted(tag_reasons(raw, keep_values=True)))
    return dedupe(typed) if dedupe_lines else typed


def audit_rows(raw: DataFrame) -> DataFrame:
    """Rejected lines, raw text unchanged, with batch_id and their reasons; repeats kept."""
    return rejected(tag_reasons(raw)).select(*LINE_COLUMNS, "batch_id", "reasons")


def validate_rows(raw: DataFrame) -> DataFrame:
    """Every raw line with batch_id and the list of rules it fails."""
    return tag_reasons(raw).select(*LINE_COLUMNS, "batch_id", "reasons")


__all__ = [
    "RULES",
    "accepted",
    "audit_rows",
    "clean_rows",
    "dedupe",
    "full_rules",
    "legacy_rules",
    "reasons_column",
    "rejected",
    "tag_reasons",
    "to_typed",
    "typed_columns",
    "validate_rows",
]
