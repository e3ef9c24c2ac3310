"""Row predicates shared by the analyses."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

# Weapon codes whose decimal text starts with 1 are firearms, replica and
# starter guns included (101-199, but also 1 and 1000).
FIREARM_CODE_PREFIX = "1"


def is_firearm(weapon_code) -> Column:
    """True when the code's decimal text starts with ``1``; null never does."""
    return F.coalesce(as_col(weapon_code).cast("string").startswith(FIREARM_CODE_PREFIX),
                      F.lit(False))


def is_located(lat="lat", lon="lon") -> Column:
    """Both coordinates present and non-zero (``0`` marks an unlocated report)."""
    la, lo = as_col(lat), as_col(lon)
    return F.coalesce(la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0), F.lit(False))


def all_present(*cols) -> Column:
    """Every listed column is non-null.  Unlike ``dropna`` a NaN counts as present."""
    return reduce(lambda a, b: a & b, [as_col(c).isNotNull() for c in cols])


def any_missing(*cols) -> Column:
    return reduce(lambda a, b: a | b, [as_col(c).isNull() for c in cols])
