"""Where further stations would shorten the way to reported incidents most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import haversine_km, is_located
from blotter.operators.joins import lookup_join
from blotter.operators.nearby import KM_PER_DEGREE
from blotter.plans.distances import nearest_station_udf
from blotter.plans.places import FARTHEST_KM, TIE_KM
from blotter.sources.work_tables import WorkTables

SITE_SCHEMA = ("site_rank int, site_lat double, site_lon double, avg_distance_km double, "
               "report_count long")
#: A cell is split into so many rows and columns; a power of two, so that cells nest exactly.
SPLIT = 8
#: Sums of distances that differ by less than this share are equal.
ROUNDING = 1e-12


def new_station_sites(reports: DataFrame, stations: DataFrame, sites: int = 5) -> DataFrame:
    """Up to ``sites`` new stations, chosen one after another among the located
    reports' points: each lowers the mean distance from a report to its nearest
    station or site most (ties to the smaller lat, then lon).  Ends early when
    no point lowers it.  Without any station the first site serves all."""
    tables = WorkTables(reports.sparkSession)
    nearest = nearest_station_udf(stations.select("precinct", "station_lat", "station_lon").toPandas())
    points = tables.save(
        reports.where(is_located("lat", "lon")).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("km", nearest("lat", "lon", F.lit(None).cast("int"))["nearest_km"])
        .withColumn("km", F.coalesce(F.nanvl("km", F.lit(FARTHEST_KM)), F.lit(FARTHEST_KM))), "points_0")
    chosen = []
    for rank in range(1, sites + 1):
        site = _best_site(points, tables, f"site_{rank}")
        if site is None:
            break
        way = haversine_km("lat", "lon", F.lit(site[0]), F.lit(site[1]))
        served = tables.save(points.withColumn("nearer", way < F.col("km") - TIE_KM)
                             .withColumn("km", F.least("km", way)), f"points_{rank}")
        mean, count = served.agg(F.sum(F.col("n") * F.col("km")) / F.sum("n"),
                                 F.sum(F.when(F.col("nearer"), F.col("n")).otherwise(0))).first()
        chosen.append((rank, *site, mean, count))
        points = served.drop("nearer")
    return reports.sparkSession.createDataFrame(chosen, SITE_SCHEMA)


def _best_site(points: DataFrame, tables: WorkTables, name: str,
               levels: int = 3) -> tuple[float, float] | None:
    """The point that, as a station, saves the reports the most distance.

    Comparing all points with each other would cost their square.  Instead, the
    area is split into cells, and each gets bounds of what a site anywhere in it
    saves.  Cells that cannot hold the best site are left out, the others are
    split again; only the points in the last ones are compared exactly."""
    south, north, west, east = points.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    if south is None:
        return None
    size = max(north - south, east - west, 1e-6) * 1.0001

    def cell(df: DataFrame) -> DataFrame:
        return (df.withColumn("r", F.floor((F.col("lat") - south) / size))
                .withColumn("c", F.floor((F.col("lon") - west) / size)))

    # pairs of a point and a cell in which a site can be nearer to it than what it has
    pairs = points.withColumn("r", F.lit(0).cast("long")).withColumn("c", F.lit(0).cast("long"))
    part = F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1)))
    for level in range(levels):
        size /= SPLIT
        reach = KM_PER_DEGREE * size * 0.7072      # from a cell's centre to its corners, at most
        centre = haversine_km("lat", "lon", (F.col("r") + 0.5) * size + south, (F.col("c") + 0.5) * size + west)
        pairs = (pairs.withColumn("i", part).withColumn("j", part)
                 .withColumn("r", F.col("r") * SPLIT + F.col("i")).withColumn("c", F.col("c") * SPLIT + F.col("j"))
                 .drop("i", "j").withColumn("way", centre).where(F.col("way") - reach < F.col("km"))
                 .join(cell(points).select("r", "c").distinct(), ["r", "c"], "left_semi"))
        most = F.col("n") * (F.col("km") - F.greatest(F.lit(0.0), F.col("way") - reach))
        least = F.col("n") * F.greatest(F.lit(0.0), F.col("km") - F.col("way") - reach)
        bounds = tables.save(pairs.groupBy("r", "c").agg(F.sum(most).alias("most"), F.sum(least).alias("least")),
                             f"{name}_bounds_{level}")
        surely = bounds.agg(F.max("least")).first()[0] or 0.0
        open_cells = bounds.where(F.col("most") >= surely * (1 - 1e-9)).select("r", "c")
        pairs = tables.save(pairs.drop("way").join(open_cells, ["r", "c"], "left_semi"), f"{name}_pairs_{level}")

    candidates = cell(points).select("r", "c", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    compared = lookup_join(pairs, candidates.join(open_cells, ["r", "c"], "left_semi"), ["r", "c"], how="inner")
    gain = F.col("n") * F.greatest(F.lit(0.0), F.col("km") - haversine_km("lat", "lon", "site_lat", "site_lon"))
    gains = tables.save(compared.groupBy("site_lat", "site_lon").agg(F.sum(gain).alias("gain")), f"{name}_gains")
    best = gains.agg(F.max("gain")).first()[0] or 0.0
    if best <= TIE_KM:
        return None
    found = gains.where(F.col("gain") >= best * (1 - ROUNDING)).agg(F.min(F.struct("site_lat", "site_lon"))).first()[0]
    return found["site_lat"], found["site_lon"]
