"""Whole numbers written as text: ZIP codes and money amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

WHOLE_NUMBER = r"^-?[0-9]+$"


def parse_whole_number(text) -> Column:
    """Text that is exactly an optional minus and digits -> int, else null.

    Spark's cast trims surrounding spaces; a padded value is deliberately not
    a whole number here, and values beyond the int range are null too."""
    c = as_col(text)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def zip_as_int(zip_code) -> Column:
    """A ZIP code text read as a whole number; ``90012-1234`` and null give
    null, so they match no income row."""
    return parse_whole_number(zip_code)


def parse_money(text) -> Column:
    """``$61,250`` -> 61250.  Every ``$`` and ``,`` is removed first; ``n/a``,
    ``$250,000+``, decimals, padded text and null give null."""
    return parse_whole_number(F.regexp_replace(as_col(text), r"[$,]", ""))
