"""Every analysis with reference SQL returns the same rows as that SQL,
on a sample and on the copy of the tables with nulls, repeats and odd keys."""

import pytest

from blotter import jobs
from blotter.plans.sql import reference_sql, reference_sql_names
from tests.compare import duck, same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = getattr(jobs, name)(spark, path)
    expected = duck(path).execute(reference_sql(name))
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in expected.description]
    ok, msg = same_rows(got.collect(), expected.fetchall())
    assert ok, f"{name} on {folder}: {msg}"
