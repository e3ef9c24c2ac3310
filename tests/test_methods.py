"""Method combinations against counting every subset of every report."""

import math
from collections import Counter
from itertools import combinations

import pytest

from blotter import jobs
from blotter.plans.methods import method_combinations
from blotter.sources import read_inputs
from tests.conftest import data_dir


def plain(texts, percent):
    rows = [sorted({c for c in text.split(" ") if c}) for text in texts if text]
    rows = [r for r in rows if r]
    counts = Counter(c for r in rows for k in range(1, len(r) + 1) for c in combinations(r, k))
    n = len(rows)
    return {" ".join(c): (a, a / n, a / n / math.prod(counts[x,] / n for x in c))
            for c, a in counts.items() if len(c) > 1 and 100 * a >= percent * n}


def as_dict(df):
    return {r.method_codes: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_combinations_of_all_reports(spark, folder):
    t = read_inputs(spark, data_dir(folder))
    want = plain([r[0] for df in (t.older, t.newer) for r in df.select("mo_codes").collect()], 1)
    got = as_dict(jobs.method_combinations(spark, data_dir(folder)))
    assert got.keys() == want.keys() and len(got) > 0
    for codes, values in want.items():
        assert got[codes] == pytest.approx(values)


def test_odd_codes_and_the_exact_share(spark):
    # made-up codes; of 700 reports exactly 7 hold the pair, of which one names a code twice
    texts = ["0329 329"] * 6 + [" 329  0329 329 "] + ["0001"] * 693 + [None, "", "  "]
    df = spark.createDataFrame([(t,) for t in texts], "mo_codes string")
    assert as_dict(method_combinations(df)) == {"0329 329": pytest.approx((7, 0.01, 100.0))}
    assert as_dict(method_combinations(df.where("mo_codes <> '0001'").limit(0))) == {}
