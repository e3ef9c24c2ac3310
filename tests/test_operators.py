"""Operators against brute-force versions, on rows built here."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators import extremes, lookup_join, top_n_overall, top_n_per_group, union_by_name
from blotter.operators.joins import hot_keys


def test_rank_ties_and_gaps(spark):
    df = spark.createDataFrame([(2010, m, c) for m, c in [(1, 9), (2, 7), (3, 5), (4, 5), (5, 1)]]
                               + [(None, None, 4)], "year int, month int, n long")
    got = sorted(tuple(r) for r in top_n_per_group(df, ["year"], "n", 3, "r")
                 .select("year", "month", "r").collect() if r[0] is not None)
    assert got == [(2010, 1, 1), (2010, 2, 2), (2010, 3, 3), (2010, 4, 3)]
    nulls = top_n_per_group(df, ["year"], "n", 3, "r").where(F.col("year").isNull()).collect()
    assert [(r["month"], r["r"]) for r in nulls] == [(None, 1)]


def test_top_n_overall_equals_global_rank(spark):
    rows = [(f"loc{i}", c) for i, c in enumerate([50, 40, 40, 30, 30, 30, 20, 10, 10, 5, 5, 5, 5, 1])]
    df = spark.createDataFrame(rows, "location string, n long")
    for n in (1, 2, 3, 5, 10, 20):
        got = sorted(tuple(r) for r in top_n_overall(df, "n", n, "r").select("location", "r").collect())
        w = Window.orderBy(F.desc("n"))
        want = sorted(tuple(r) for r in df.withColumn("r", F.rank().over(w))
                      .where(F.col("r") <= n).select("location", "r").collect())
        assert got == want


def test_extremes_tie_breaks_and_overlap(spark):
    df = spark.createDataFrame([(f"9000{i}", 100) for i in range(7)], "zip string, inc int")
    got = {r["zip"]: r["extreme"] for r in extremes(df, "zip", "inc", 3).collect()}
    assert got == {"90000": "top", "90001": "top", "90002": "top",
                   "90004": "bottom", "90005": "bottom", "90006": "bottom"}
    small = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "zip string, inc int")
    got = {r["zip"]: r["extreme"] for r in extremes(small, "zip", "inc", 3).collect()}
    assert got == {"a": "top", "b": "top"}
    empty = small.where(F.lit(False))
    assert extremes(empty, "zip", "inc", 3).count() == 0


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y",)], "s string")
    got = sorted((r["id"] or 0, r["s"]) for r in union_by_name(a, b, a).collect())
    assert got == [(0, "y"), (1, "x"), (1, "x")]


def test_salted_join_equals_plain_join(spark):
    # one hot key holds most of the fact rows; the lookup repeats a key
    facts = spark.createDataFrame([(i, 1.0 if i % 3 else float(i % 7), 2.0) for i in range(3000)]
                                  + [(i, None, 2.0) for i in range(3000, 4000)],
                                  "id long, lat double, lon double")
    dim = spark.createDataFrame([(1.0, 2.0, "z1"), (1.0, 2.0, "z1b"), (3.0, 2.0, "z3"),
                                 (None, 2.0, "zn")], "lat double, lon double, zip string")
    plain = lookup_join(facts, dim, ["lat", "lon"], strategy="merge")
    salted = lookup_join(facts, dim, ["lat", "lon"], max_broadcast_rows=1, salt_buckets=8)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
    lats = [1.0 if i % 3 else float(i % 7) for i in range(3000)]
    assert plain.count() == 1000 + sum(2 if x == 1.0 else 1 for x in lats)
    assert [tuple(r) for r in hot_keys(facts.select(F.col("lat").alias("k")), ["k"],
                                       fraction=1.0, min_share=0.2).collect()] == [(1.0,)]


def test_lookup_join_expression_key(spark):
    facts = spark.createDataFrame([(1, "90001"), (2, "90001-1234"), (3, None)], "id int, zip string")
    dim = spark.createDataFrame([(90001, "A"), (90001, "B")], "income_zip int, community string")
    from blotter.functions import zip_as_int
    got = sorted((r["id"], r["zip"], r["community"])
                 for r in lookup_join(facts, dim, [zip_as_int("zip")], ["income_zip"]).collect())
    assert got == [(1, "90001", "A"), (1, "90001", "B"), (2, "90001-1234", None), (3, None, None)]


def test_null_predicates_and_preview(spark):
    from blotter.functions import all_present, any_missing
    from blotter.operators import preview
    df = spark.createDataFrame([(1, 1.0), (2, None), (None, float("nan")), (4, 4.0)],
                               "a int, b double")
    assert sorted(r["a"] for r in df.where(all_present("a", "b")).collect()) == [1, 4]
    assert df.where(any_missing("a", "b")).count() == 2
    assert [r["a"] for r in preview(df.where(F.col("a").isNotNull()), "a", 2).collect()] == [1, 2]


def test_broadcast_only_within_the_checked_bound(spark):
    from blotter.operators.joins import fits_broadcast
    facts = spark.range(2000).select(F.col("id"), (F.col("id") % 50).alias("k"))
    dim = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert fits_broadcast(dim, 50) and not fits_broadcast(dim, 49)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = lookup_join(facts, dim, ["k"], max_broadcast_rows=50)
        large = lookup_join(facts, dim, ["k"], max_broadcast_rows=10)
        assert "BroadcastExchange" in plan(small)
        assert "BroadcastExchange" not in plan(large)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
