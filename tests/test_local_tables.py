"""Small tables built from literals."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from flowvigil.functions import local


def test_local_table_types_and_values(spark):
    rows = [(1, 2.5, "a", dt.datetime(2024, 1, 1, 0, 5), None), (np.int64(2), np.float64(float("inf")), None, None, True)]
    df = local.local_table(spark, rows, "id bigint, x double, s string, t timestamp_ntz, b boolean")
    assert df.dtypes == [("id", "bigint"), ("x", "double"), ("s", "string"), ("t", "timestamp_ntz"), ("b", "boolean")]
    got = [tuple(r) for r in df.orderBy("id").collect()]
    assert got == [(1, 2.5, "a", dt.datetime(2024, 1, 1, 0, 5), None), (2, float("inf"), None, None, True)]


def test_local_table_empty_and_large(spark, monkeypatch):
    empty = local.local_table(spark, [], "a bigint, b double")
    assert empty.count() == 0 and empty.columns == ["a", "b"]
    monkeypatch.setattr(local, "MAX_LITERAL_ROWS", 3)
    big = local.local_pandas(spark, pd.DataFrame({"a": range(10), "b": [0.5] * 10}), ["a", "b"], "a bigint, b double")
    assert big.count() == 10 and big.agg({"a": "sum"}).first()[0] == 45
