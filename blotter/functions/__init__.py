"""Column -> Column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation; none calls back into Python."""

from blotter.functions.dates import REPORT_DATE_FORMAT, parse_report_date, year_of
from blotter.functions.numbers import parse_money, parse_whole_number, zip_as_int
from blotter.functions.time_of_day import DAY_PARTS, day_part, hour_of
from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km
from blotter.functions.rows import row_fingerprint
from blotter.functions.predicates import (
    all_present,
    any_missing,
    is_firearm,
    is_located,
)

__all__ = [
    "REPORT_DATE_FORMAT", "parse_report_date", "year_of",
    "parse_money", "parse_whole_number", "zip_as_int",
    "DAY_PARTS", "day_part", "hour_of",
    
    "EARTH_RADIUS_KM", "haversine_km",
    "all_present", "any_missing", "is_firearm", "is_located", "row_fingerprint",
]
