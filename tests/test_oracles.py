"""Every job with reference SQL returns exactly what the SQL returns, on two table sets."""

import pytest

from .compare import duck, multiset_diff, rows_of_duck, rows_of_spark
from .conftest import scale_dir
from .oracle_cases import CASES

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    folder = scale_dir(scale)
    job, sql = CASES[name]
    cols, expected = rows_of_duck(_con(folder), sql)
    df = job(spark, folder)
    assert sorted(df.columns) == sorted(cols), f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df, cols)
    diff = multiset_diff(got, expected)
    assert not diff, f"{name} at {scale}:\n{diff}"
