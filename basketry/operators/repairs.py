"""Second chance for rejected lines whose date or price was only written in another layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import parse_invoice_date, parse_price
from basketry.operators import validation as V
from basketry.schemas import LINE_COLUMNS

#: Reasons that a repair can remove, in rule order.
REPAIRABLE = ["invoice_date", "unit_price"]
#: Other layouts of a date, with the groups of day, month, year, hour and minute.
DATE_LAYOUTS = {
    r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):[0-5][0-9]\z": (1, 2, 3, 4, 5),
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):[0-5][0-9]\z": (3, 2, 1, 4, 5),
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z": (2, 1, 3, 4, 5),
}
DECIMAL_COMMA = r"^([+-]?[0-9]+),([0-9]{1,2})\z"


def repaired_date(text: Column) -> Column:
    """The date as dd-MM-yyyy HH:mm if it has one of the known layouts, without spaces around it."""
    text = F.trim(text)
    out = text
    for layout, groups in DATE_LAYOUTS.items():
        day, month, year, hour, minute = (F.regexp_extract(text, layout, g) for g in groups)
        two = lambda part: F.lpad(part, 2, "0")
        written = F.concat(two(day), F.lit("-"), two(month), F.lit("-"), year, F.lit(" "), two(hour), F.lit(":"), minute)
        out = F.when(text.rlike(layout), written).otherwise(out)
    return out


def repaired_price(text: Column) -> Column:
    """The price without spaces around it and one leading pound sign, and with a point for a decimal comma."""
    return F.regexp_replace(F.regexp_replace(F.trim(text), "^£", ""), DECIMAL_COMMA, "$1.$2")


def recovered_lines(tagged: DataFrame) -> DataFrame:
    """Rejected lines that pass every rule after the repair, typed, with the reasons they had been rejected for.

    One row per distinct batch and typed line; lines that the batch's accepted
    ones hold already are left out. Nothing but date and price is repaired, so
    only lines without another reason are looked at, and only a text that its
    rule refused is repaired and parsed again.
    """
    near = tagged.filter(F.size(F.array_except("reasons", F.array(*map(F.lit, REPAIRABLE)))) == 0)
    texts = {"_date": F.col("InvoiceDate"), "_price": F.col("UnitPrice")}
    typed = V.to_typed(near.withColumns(texts), ["batch_id", "reasons", *texts]).withColumns(
        {
            "InvoiceDate": F.coalesce("InvoiceDate", parse_invoice_date(repaired_date(F.col("_date")))),
            "UnitPrice": F.coalesce("UnitPrice", parse_price(repaired_price(F.col("_price")))),
        }
    )
    keys = [*LINE_COLUMNS, "batch_id"]
    passing = typed.filter(F.col("InvoiceDate").isNotNull() & F.col("UnitPrice").isNotNull()).select(*keys, "reasons")
    # Hardly any lines are equal, so they are dealt out first rather than collected by each task that reads them.
    met = passing.repartition(*keys).groupBy(*keys).agg(
        *[F.bool_or(F.array_contains("reasons", rule)).alias(f"_{rule}") for rule in REPAIRABLE],
        F.bool_or(F.size("reasons") == 0).alias("_accepted"),
    )
    had = {rule: F.col(f"_{rule}") for rule in REPAIRABLE}
    # A line without a batch equals no accepted one.
    known = F.col("_accepted") & F.col("batch_id").isNotNull()
    return met.select(*keys, V.names_where(had).alias("reasons"), known.alias("_known")).filter(~F.col("_known") & (F.size("reasons") > 0)).drop("_known")
