"""Every job with reference SQL returns exactly the rows the SQL states, on two data sets:
the regular sf0.01 tables and the small 'odd' copy with nulls, repeats and shuffled rules."""

from __future__ import annotations

import os

import pytest

from shopfunnel import jobs
from shopfunnel.sql import names, reference_sql

from .reference import diff, duck, duck_rows, spark_rows

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} not present")
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(duck(data_dir), reference_sql(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
