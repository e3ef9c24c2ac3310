"""Coordinates from neighbours on made-up addresses."""

from blotter.plans.places import coordinate_repair


def test_closest_house_number_and_ties(spark):
    rows = [(1, "  100   OAK  ST ", 34.0, -118.0), (1, "100 OAK ST", 34.1, -118.1), (1, "100 OAK ST", 34.1, -118.1),
            (1, "300 OAK ST", 34.3, -118.3), (1, "0300 OAK ST", 34.3, -118.3), (2, "190 OAK ST", 35.0, -118.0),
            (1, "100 OAK ST", 0.0, 0.0), (1, "200 OAK ST", 0.0, 0.0), (1, "200  OAK ST", None, None),
            (1, "201 OAK ST", 0.0, 1.0), (1, "900 OAK ST", None, 1.0), (1, "5 OAK ST", 0.0, 0.0),
            (1, "OAK ST", 0.0, 0.0), (2, "7 ELM", 0.0, 0.0), (1, "1234567890 OAK ST", 0.0, 0.0),
            (1, "00300 OAK ST", 0.0, 0.0), (3, "MAIN", 34.5, -118.5), (3, " MAIN", 0.0, 0.0)]
    got = coordinate_repair(spark.createDataFrame(rows, "area int, location string, lat double, lon double"))
    assert [tuple(r) for r in got.collect()] == [
        (1, "00300 OAK ST", 1, 34.3, -118.3, 0), (1, "100 OAK ST", 1, 34.1, -118.1, 0),
        (1, "1234567890 OAK ST", 1, None, None, None), (1, "200 OAK ST", 2, 34.1, -118.1, 100),
        (1, "201 OAK ST", 1, 34.3, -118.3, 99), (1, "5 OAK ST", 1, 34.1, -118.1, 95),
        (1, "900 OAK ST", 1, 34.3, -118.3, 600), (1, "OAK ST", 1, None, None, None),
        (2, "7 ELM", 1, None, None, None), (3, "MAIN", 1, 34.5, -118.5, 0)]
    assert coordinate_repair(got.limit(0).withColumnRenamed("address", "location")).count() == 0
