"""Column expressions: lenient parsing of till text, text normalisation and exact arithmetic.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from basketry.functions.parsing import (
    canonical_id,
    fixed_width_int,
    int_fraction_is_zero,
    is_price_text,
    lenient_int,
    parse_invoice_date,
    parse_price,
    price_fits,
)
from basketry.functions.text import (
    code_point_key,
    fold_case_trim,
    keep_longer,
    normalize_description,
)
from basketry.functions.arithmetic import line_value, round_half_away, weighted_mean

__all__ = [
    "canonical_id",
    "code_point_key",
    "fixed_width_int",
    "fold_case_trim",
    "int_fraction_is_zero",
    "is_price_text",
    "keep_longer",
    "lenient_int",
    "line_value",
    "normalize_description",
    "parse_invoice_date",
    "parse_price",
    "price_fits",
    "round_half_away",
    "weighted_mean",
]
