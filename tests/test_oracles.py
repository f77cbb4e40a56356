"""Every query that has DuckDB SQL stating its result is compared with it on
the smallest tables and on the table copy with nulls, repeats and repeated
keys."""

import pytest

from ledgerline.plans import queries
from ledgerline.plans.oracles import oracle_queries
from tests.helpers import compare_with_sql, data_dir

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, dataset):
    root = data_dir(dataset)
    df = getattr(queries, name)(spark, root)
    compare_with_sql(df, root, oracle_queries()[name], f"{name} on {dataset}")
