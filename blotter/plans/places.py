"""Where reports gather: hotspots, near repeats and ZIP codes of nearby blocks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import is_located, parse_report_date
from blotter.operators.components import connected_components
from blotter.operators.nearby import pairs_within
from blotter.sources.work_tables import WorkTables

#: Distances that differ by less than a millimetre count as equal.
TIE_KM = 1e-6
#: No two points on Earth are farther apart.
FARTHEST_KM = 20_050.0


def _others(points: DataFrame, **columns) -> DataFrame:
    return points.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                         *[F.col(c).alias(name) for name, c in columns.items()])


def crime_hotspots(reports: DataFrame, radius_km: float = 0.5, share: float = 0.001) -> DataFrame:
    """Connected groups of points around which reports are dense: at least
    ``share`` of all located reports lie within ``radius_km``.  Each group is
    known by its point with the most reports (ties to the smaller lat, lon)."""
    tables = WorkTables(reports.sparkSession)
    points = tables.save(
        reports.where(is_located("lat", "lon")).groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.xxhash64("lat", "lon")), "points")
    total = points.agg(F.sum("n")).first()[0] or 0
    around = pairs_within(points, _others(points, other_n="n"), radius_km)
    dense = tables.save(around.groupBy("id", "lat", "lon", "n").agg(F.sum("other_n").alias("near"))
                        .where(F.col("near") >= F.lit(Decimal(str(share)) * total)), "dense")
    links = pairs_within(dense, _others(dense, b="id"), radius_km).select(F.col("id").alias("a"), "b")
    groups = connected_components(links, tables)
    peak = F.min(F.struct(-F.col("n"), "lat", "lon"))
    return (dense.join(groups, "id").groupBy("component")
            .agg(peak.alias("peak"), F.count(F.lit(1)).alias("point_count"),
                 F.sum("n").alias("report_count"))
            .select(F.col("peak.lat").alias("peak_lat"), F.col("peak.lon").alias("peak_lon"),
                    "point_count", "report_count")
            .orderBy(F.desc("report_count"), "peak_lat", "peak_lon"))


def near_repeat_burglaries(reports: DataFrame, offense_code: int = 310) -> DataFrame:
    """Pairs of burglaries by distance (bands of 200 m up to 1 km, 0 the same
    point) and gap (weeks 0 to 3), beside the number expected if place and
    time were unrelated.

    Pairs are counted from events per point and day, never listed one by one:
    a point with many events costs its days, not its pairs."""
    day = F.date_diff(parse_report_date("date_occurred"), F.lit("1970-01-01").cast("date"))
    events = (reports.where((F.col("offense_code") == offense_code) & is_located("lat", "lon"))
              .select("incident_id", day.alias("day"), "lat", "lon").dropna().distinct())
    tables = WorkTables(reports.sparkSession)
    daily = tables.save(events.groupBy("lat", "lon", "day").agg(F.count(F.lit(1)).alias("n")), "daily")
    points = daily.groupBy("lat", "lon").agg(F.sum("n").alias("n"))
    near = pairs_within(points, _others(points, other_n="n"), 1.0).withColumn(
        "distance_band", F.ceil(F.col("distance_km") * 5).cast("int"))
    near = tables.save(near, "near")
    total = daily.agg(F.sum("n")).first()[0] or 0

    def four_weeks(dates: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
        """Join dates less than 28 days apart and add their week band."""
        spread = dates.withColumn("_p", F.explode(F.sequence(F.lit(-1), F.lit(1)))).withColumn(
            "_p", F.floor(F.col("day") / 28) + F.col("_p"))
        gap = F.abs(F.col("day") - F.col("other_day"))
        return (spread.join(other.withColumn("_p", F.floor(F.col("other_day") / 28)), [*keys, "_p"])
                .where(gap < 28).withColumn("week_band", F.floor(gap / 7).cast("int")))

    def pairs(df: DataFrame, *bands: str) -> DataFrame:
        """Unordered pairs from ordered ones, events with themselves left out."""
        itself = F.when(F.greatest(*bands, F.lit(0)) == 0, F.lit(total)).otherwise(0)
        return df.groupBy(*bands).agg(F.sum(F.col("n") * F.col("other_n")).alias("_n")).select(
            *bands, ((F.col("_n") - itself) / 2).cast("long").alias("_".join(bands) + "_pairs"))

    days = daily.groupBy("day").agg(F.sum("n").alias("n"))
    by_week = pairs(four_weeks(days, days.toDF("other_day", "other_n"), []), "week_band")
    by_distance = pairs(near, "distance_band")
    meeting = daily.join(near.drop("n", "other_n"), ["lat", "lon"])
    by_both = pairs(four_weeks(meeting, _others(daily, other_day="day", other_n="n"),
                               ["other_lat", "other_lon"]), "distance_band", "week_band")
    grid = reports.sparkSession.range(24).select(
        F.floor(F.col("id") / 4).cast("int").alias("distance_band"),
        (F.col("id") % 4).cast("int").alias("week_band"))

    def known(column: str):
        return F.coalesce(column, F.lit(0)).cast("long")

    chance = known("distance_band_pairs") * known("week_band_pairs").cast("double")
    return (grid.join(by_both, ["distance_band", "week_band"], "left")
            .join(by_distance, "distance_band", "left").join(by_week, "week_band", "left")
            .select("distance_band", "week_band", known("distance_band_week_band_pairs").alias("pair_count"),
                    F.try_divide(chance, F.lit(total * (total - 1) / 2)).alias("expected_pairs"))
            .withColumn("ratio", F.try_divide("pair_count", "expected_pairs"))
            .orderBy("distance_band", "week_band"))


def zip_repair(reports: DataFrame, geocodes: DataFrame, first_km: float = 1.0) -> DataFrame:
    """For each located block without a plain five-digit ZIP: its reports, the
    ZIP of the nearest block that has one (ties to the smaller) and the
    distance; null if no block has any.

    Blocks look within ``first_km``; those that find nothing look eight times
    as far, and so on around the globe, so few blocks ever meet many others."""
    tables = WorkTables(reports.sparkSession)
    plain = geocodes.where(F.col("zip_code").rlike(r"^[0-9]{5}\z")).select("lat", "lon").distinct()
    left = tables.save(
        reports.where(is_located("lat", "lon")).groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("report_count")).join(plain, ["lat", "lon"], "left_anti"), "left")
    zips = geocodes.where(F.col("zip_code").rlike(r"^[0-9]{5}(-[0-9]{4})?\z")).dropna(
        subset=["lat", "lon"]).select("lat", "lon", F.substring("zip_code", 1, 5).alias("zip")).distinct()
    candidates = tables.save(_others(zips, zip="zip"), "candidates")
    found, km = [], first_km
    while not left.isEmpty() and km < 8 * FARTHEST_KM and not candidates.isEmpty():
        by_zip = (pairs_within(left, candidates, km).groupBy("lat", "lon", "report_count", "zip")
                  .agg(F.min("distance_km").alias("km")))
        best = by_zip.groupBy("lat", "lon", "report_count").agg(
            F.min("km").alias("distance_km"), F.collect_list(F.struct("zip", "km")).alias("all"))
        tied = F.filter("all", lambda z: z["km"] < F.col("distance_km") + TIE_KM)
        # a tie may lie just beyond the radius; such blocks look farther
        found.append(tables.save(
            best.where(F.col("distance_km") + TIE_KM <= km)
            .select("lat", "lon", "report_count", F.array_min(F.transform(tied, lambda z: z["zip"]))
                    .alias("zip_code"), "distance_km"), f"found_{len(found)}"))
        left = tables.save(left.join(found[-1], ["lat", "lon"], "left_anti"), f"left_{len(found)}")
        km *= 8
    result = left.select("lat", "lon", "report_count", F.lit(None).cast("string").alias("zip_code"),
                         F.lit(None).cast("double").alias("distance_km"))
    for part in found:
        result = result.unionByName(part)
    return result.orderBy("lat", "lon")


def coordinate_repair(reports: DataFrame) -> DataFrame:
    """For each area and block address with unlocated reports: their number and
    the coordinates most frequent there, else at the closest house number of the
    street (ties to the lower), with the difference in house numbers.

    Neighbours are found in the order of house numbers, so a street costs its
    addresses once, not its pairs of addresses."""
    address = F.regexp_replace(F.btrim("location", F.lit(" ")), " +", " ")
    # a house number of up to nine digits, a space and the street
    parsed = r"(?s)^([0-9]{1,9}) (.+)\z"
    tables = WorkTables(reports.sparkSession)
    counts = tables.save(
        reports.select("area", address.alias("address"),
                       F.when(is_located("lat", "lon"), F.struct("lat", "lon")).alias("at"))
        .groupBy("area", "address", "at").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("street", F.regexp_extract("address", parsed, 2))
        .withColumn("number", F.regexp_extract("address", parsed, 1).try_cast("int")), "counts")
    known, unlocated = counts.where("at is not null"), counts.where("at is null")

    def usual(*keys: str) -> DataFrame:
        """The most frequent coordinates of each key, ties to the smaller."""
        return known.groupBy(*keys, "at").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
            F.min(F.struct(-F.col("n"), "at"))["at"].alias("usual"))

    wanted = unlocated.join(usual("area", "address"), ["area", "address"], "left")
    house = F.struct("number", "usual").alias("house")
    numbered = usual("area", "street", "number").where("number is not null").select(
        "area", "street", "number", house, F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("long").alias("n"))
    lost = wanted.where("usual is null and number is not null").select(
        "area", "street", "number", F.lit(None).cast(numbered.schema["house"].dataType).alias("house"), "address", "n")
    street = Window.partitionBy("area", "street").orderBy("number")
    below, above = street.rangeBetween(Window.unboundedPreceding, 0), street.rangeBetween(0, Window.unboundedFollowing)
    lower, higher = F.col("number") - F.col("below.number"), F.col("above.number") - F.col("number")
    closest = F.when(F.coalesce(lower <= higher, F.col("below").isNotNull()), F.col("below")).otherwise(F.col("above"))
    neighbours = (lost.union(numbered.select(lost.columns))
                  .withColumn("below", F.last("house", ignorenulls=True).over(below))
                  .withColumn("above", F.first("house", ignorenulls=True).over(above))
                  .where("n is not null").withColumn("closest", closest)
                  .select("area", "address", "n", F.col("closest.usual").alias("usual"),
                          F.abs(F.col("closest.number") - F.col("number")).alias("gap")))
    same = wanted.where("usual is not null or number is null").select(
        "area", "address", "n", "usual", F.when(F.col("usual").isNotNull(), F.lit(0)).alias("gap"))
    return same.union(neighbours).select(
        "area", "address", F.col("n").alias("report_count"), "usual.lat", "usual.lon",
        F.col("gap").cast("int").alias("number_gap")).orderBy("area", "address")
