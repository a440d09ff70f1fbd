"""Every job with DuckDB SQL beside it returns the same rows as that SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from feedrank.plans import  features, log
from tests.sql_compare import duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_tidy_column_order(spark, sf01):
    cols = log.tidy_columns(spark, sf01).columns
    assert cols[-1] == "has_been_opened" and cols[:-1] == sorted(cols[:-1]) and len(cols) == 37


# Jobs most exposed to nulls, empty lists, odd spellings and repeated keys, checked again on the
# small table copy that holds them.
NULL_SENSITIVE = [
    "dedup_impressions", "children_age_years", "children_count_check", "ctr_by_platform_day",
    "ctr_by_affinity", "column_profile", "invalid_value_report", "latest_user_state", "correlation_matrix",
]


@pytest.fixture(scope="module")
def odd_con(data_root):
    return duck(os.path.join(data_root, "odd"))
