"""Great-circle distance between two points given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km: 2 r asin(sqrt(a)), where
    a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2).

    A null input gives null.  ``a`` is clamped to 1 so rounding near the
    antipode cannot push asin out of its domain; the clamp uses ``least``
    (evaluated once) behind an explicit null guard, since ``least`` alone
    would turn a null into 1."""
    la1, lo1, la2, lo2 = (as_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(la1), F.radians(la2)
    dp = p2 - p1
    dl = F.radians(lo2) - F.radians(lo1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    present = la1.isNotNull() & lo1.isNotNull() & la2.isNotNull() & lo2.isNotNull()
    return F.when(present, F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0)))))
