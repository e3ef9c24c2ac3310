"""Report dates arrive as text such as ``01/02/2010 12:00:00 AM``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

# Month/day/four-digit year and a 12-hour clock; single-digit month and day
# are accepted (``7/4/2016 12:00:00 AM``).
REPORT_DATE_FORMAT = "M/d/yyyy hh:mm:ss a"


def parse_report_date(text, fmt: str = REPORT_DATE_FORMAT) -> Column:
    """Text -> date.  Impossible dates (``02/30``, month 13, ``00/00/0000``),
    other layouts, empty text and null all give null instead of an error, so
    one bad value never stops an ingest.  The time part is discarded."""
    return F.try_to_date(as_col(text), fmt)


def year_of(date) -> Column:
    return F.year(as_col(date))
