"""Column expressions used by the cleaning, modelling and report operators.

Every function takes and returns a ``Column`` built from Spark's built-in
functions, so all of them stay inside whole-stage code generation.
"""

from starmart.functions.columns import (
    clean_price,
    map_values,
    iso_date,
    gender_label,
    lenient_int,
    title_words,
    tidy,
    full_name,
    to_column,
    utc_date,
    utc_month,
)

__all__ = [
    "clean_price",
    "map_values",
    "iso_date",
    "gender_label",
    "lenient_int",
    "title_words",
    "tidy",
    "full_name",
    "to_column",
    "utc_date",
    "utc_month",
]
