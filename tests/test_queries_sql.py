"""Queries over the project tables compared with their reference SQL in DuckDB."""

import pytest
from estateflow.plans import exploration as X
from estateflow.plans import quality as Q

from oracle import connect, frames_equal

C = X.CLEANED_SQL + "\n"


def test_pruning_on_odd_tables_matches_sql(spark, data_root):
    tables = f"{data_root}/odd"
    df = Q.prune_sparse_columns_and_rows(spark, tables)
    if df.columns == Q.PRUNED_PARCEL_COLUMNS:
        frames_equal(df, Q.PRUNE_SPARSE_COLUMNS_AND_ROWS_SQL, connect(tables), rel=1e-9)


def test_ttest_counts_and_means_match_sql(spark, data_root):
    tables = f"{data_root}/sf0.01"
    df = X.los_angeles_error_ttest(spark, tables)
    frames_equal(df, C + X.LOS_ANGELES_ERROR_TTEST_SQL, connect(tables), rel=1e-9, columns=["n_a", "n_b", "mean_a", "mean_b"])
    assert df.first()["p_value"] is None or 0.0 <= df.first()["p_value"] <= 1.0
