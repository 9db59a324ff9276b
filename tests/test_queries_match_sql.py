"""Tests that every query with a SQL equivalent matches its reference SQL on typical and edge-case datasets."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallycast import plans
from tests.comparing import assert_matches_sql


def discover_sql_queries():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and hasattr(query_module, name.lower()):
                    yield pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(
    spark, query, sql, sample_dir, awkward_dir, brief_dir, empty_dir
):
    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, awkward_dir, brief_dir, empty_dir]))
