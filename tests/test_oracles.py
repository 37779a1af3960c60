"""Every query with a stated result against its DuckDB SQL, on a regular and an odd dataset.

The odd dataset is a small copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from feedlens.plans import catalog
from tests.conftest import dataset
from tests.oracle import compare, sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, name, folder):
    root = dataset(folder)
    compare(getattr(catalog, name)(spark, root), root, name)
