"""Time of day, written as an HHMM integer (45 = 00:45)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

# Day parts by hour, first matching range wins: [5, 12) Morning,
# [12, 17) Afternoon, [17, 21) Evening; every other hour is Night.
DAY_PARTS = (("Morning", 5, 12), ("Afternoon", 12, 17), ("Evening", 17, 21))
NIGHT = "Night"


def hour_of(hhmm) -> Column:
    """HHMM -> hour, the fraction dropped (1159 -> 11, 45 -> 0)."""
    return (as_col(hhmm) / F.lit(100)).cast("int")


def day_part(hour) -> Column:
    """Hour -> Morning, Afternoon, Evening or Night.  Out-of-range hours such
    as 24 are Night; a null hour stays null and forms its own group."""
    h = as_col(hour)
    expr = None
    for label, lo, hi in DAY_PARTS:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(h.isNotNull(), NIGHT)
