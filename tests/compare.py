"""Helpers for comparing tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from loadloom.schemas import KEY_COLUMNS, MODEL_INPUTS, RAW_INPUT_SCHEMAS
from loadloom.settings import DEFAULT_SETTINGS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the raw inputs in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in sort_columns:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting columns or SQL expressions."""
    selected_df = df.selectExpr(*columns) if columns else df
    aliases = [f"column{i}" for i in range(len(selected_df.columns))]
    return [
        tuple(row) for row in selected_df.toDF(*aliases).orderBy(*aliases).collect()
    ]


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert hourly station rows to pandas, sorted by station and timestamp."""
    return df.toArrow().to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)


def predict_closed_form_ridge(
    features_pdf: pd.DataFrame,
    scoring_pdf: pd.DataFrame,
    before: str = DEFAULT_SETTINGS.test_start,
) -> np.ndarray:
    """Fit a NumPy ridge regression on rows earlier than ``before`` and predict ``scoring_pdf``."""
    train_pdf = features_pdf[features_pdf.timestamp_hour < before]
    feature_columns = [
        name
        for name in MODEL_INPUTS
        if train_pdf[name].astype(float).std(ddof=0) >= 1e-9
    ]
    x = train_pdf[feature_columns].to_numpy(float)
    x_new = scoring_pdf[feature_columns].to_numpy(float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    x = (x - mean) / std
    y = train_pdf.target.to_numpy()
    coefficients = np.linalg.solve(
        x.T @ x + np.eye(len(feature_columns)), x.T @ (y - y.mean())
    )
    return np.maximum((x_new - mean) / std @ coefficients + y.mean(), 0)
