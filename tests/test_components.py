"""Connected components against a plain search, and how many turns they take."""

import random

import pytest

from blotter.operators.components import connected_components
from blotter.sources.work_tables import WorkTables


def plain_components(links):
    component = {}
    for a, b in links:
        if a is not None and b is not None:
            x, y = component.setdefault(a, {a}), component.setdefault(b, {b})
            if x is not y:
                x |= y
                component.update(dict.fromkeys(y, x))
    return {i: min(found) for i, found in component.items()}


class CountedTables(WorkTables):
    """Counts the turns by their tables."""

    turns = 0

    def save(self, df, name):
        self.turns += "_large_" in name
        return super().save(df, name)


def chains():
    rng = random.Random(6)
    ids = rng.sample(range(1 << 40), 1024)
    yield list(zip(ids, ids[1:])), 15
    # the smallest id beside the largest, then downwards
    ids = [0, *range(1023, 0, -1)]
    yield list(zip(ids, ids[1:])), 15
    yield [(rng.randrange(600), rng.randrange(600)) for _ in range(350)] + [
        (7, 7), (9_000, 9_000), (None, 3), (5, None), (None, None), (-4, 3), (-4, 3)], 15
    yield [(0, i) for i in range(1, 2000)], 3


@pytest.mark.parametrize("case", range(4))
def test_components_in_few_turns(spark, case):
    links, most = list(chains())[case]
    tables = CountedTables(spark)
    got = connected_components(spark.createDataFrame(links, "a long, b long"), tables)
    assert {r.id: r.component for r in got.collect()} == plain_components(links)
    assert tables.turns <= most


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), WorkTables(spark)).count() == 0
