"""Fit, validation and test splits, and deterministic sampling.

Positional splits are computed by finding the boundary row and comparing each row against it.
This avoids a global sort and makes the result independent of the table's physical layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from loadloom.functions.binning import LEVELS, demand_level
from loadloom.functions.clock import timestamp_literal
from loadloom.functions.literals import literal
from loadloom.operators import ordering
from loadloom.operators.shaping import aggregate, with_columns, fill_grid, named
from loadloom.schemas import KEY_COLUMNS
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources.storage import materialize

SPLITS = ("fit", "validation", "test")

_ROWS_PER_HASH_BUCKET = 4096


def is_training(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL predicate matching hours before the test period."""
    return f"(timestamp_hour < {timestamp_literal(settings.test_start)})"


def is_test(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL predicate matching hours in the test period."""
    return f"(NOT {is_training(settings)})"


def period_name_expr(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL expression that labels each hour as 'train' or 'test'."""
    return f"if({is_training(settings)}, 'train', 'test')"


def assign_splits(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``split_name`` and ``demand_level`` to a materialized feature table.

    The first 90% of the training rows are labelled 'fit' and the rest 'validation'. Rows are
    ordered by station and time, or by time and station if ``settings.validate_by_time`` is set.
    """
    sort_keys = KEY_COLUMNS[::-1] if settings.validate_by_time else KEY_COLUMNS
    is_fit = _first_n_condition(
        features.filter(is_training(settings)), sort_keys, "9 * total div 10"
    )
    split_expr = f"if({is_test(settings)}, 'test', if({is_fit}, 'fit', 'validation'))"
    return with_columns(
        features, {"split_name": split_expr, "demand_level": demand_level("target")}
    )


def sample_for_tuning(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample exactly half of the training rows of a materialized feature table and assign splits.

    The sample consists of the rows with the lowest seeded key hashes.
    """
    train_df = features.filter(is_training(settings))
    hash_expr = _sample_hash_expr(settings.seed)
    bucket_bits = max((train_df.count() // _ROWS_PER_HASH_BUCKET).bit_length(), 1)
    sort_keys = [
        f"shiftright({hash_expr}, {64 - bucket_bits})",
        hash_expr,
        *KEY_COLUMNS,
    ]
    return assign_splits(
        train_df.filter(_first_n_condition(train_df, sort_keys, "total div 2")),
        settings,
    )


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SETTINGS.seed) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``n`` station hours, chosen by lowest hash.

    Rows are prefiltered by a hash threshold, so only slightly more than ``n`` need to be sorted.
    """
    total_rows = df.count()
    oversample_size = n + 6 * math.sqrt(n) + 10
    while oversample_size < total_rows:
        candidates = materialize(
            df.filter(
                f"{_sample_hash_expr(seed)} < {int((oversample_size / total_rows - 0.5) * 2**64)}L"
            )
        )
        if candidates.count() >= n:
            df = candidates
            break
        oversample_size *= 2
    return df.orderBy(expr(_sample_hash_expr(seed)), *KEY_COLUMNS).limit(n)


def summarise_periods(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the row count, time range and share of rows, with one row each for train and test."""
    agg_exprs = {
        "hours": "count(*)",
        "first_hour": "min(timestamp_hour)",
        "last_hour": "max(timestamp_hour)",
    }
    by_period = with_columns(
        features, {"split_name": period_name_expr(settings)}
    ).groupBy("split_name")
    grid = [("train",), ("test",)]
    summary = fill_grid(
        aggregate(by_period, agg_exprs), grid, {"split_name": "string"}, ["hours"]
    )
    return summary.selectExpr("*", "try_divide(hours, sum(hours) OVER ()) AS share")


def class_balance(splits: DataFrame) -> DataFrame:
    """Count rows per split and demand level, and add balanced class weights from the fit split."""
    schema = {"split_name": "string", "demand_level": "int"}
    counts = aggregate(splits.groupBy(*schema), {"hours": "count(*)"})
    weight_expr = (
        f"if(split_name = 'fit', try_divide(split_hours, {len(LEVELS)} * hours), NULL)"
    )
    return (
        fill_grid(counts, list(product(SPLITS, LEVELS)), schema, ["hours"])
        .selectExpr("*", "sum(hours) OVER (PARTITION BY split_name) AS split_hours")
        .selectExpr(
            "*",
            "try_divide(hours, split_hours) AS share",
            f"max({weight_expr}) OVER (PARTITION BY demand_level) AS class_weight",
        )
    )


def _sample_hash_expr(seed: int) -> str:
    return f"xxhash64({literal(seed)}, {', '.join(KEY_COLUMNS)})"


def _first_n_condition(df: DataFrame, sort_keys: Sequence[str], n_expr: str) -> str:
    """Return a SQL predicate matching the first N rows by ``sort_keys``, which must have no ties.

    ``n_expr`` gives N in terms of the ``total`` row count. Rows are counted per value of the first
    sort key to find the group containing the boundary row, so only that group has to be sorted.
    """
    keys_df = df.selectExpr(*named({f"key{i}": key for i, key in enumerate(sort_keys)}))
    group_counts = ordering.RangePartitionedRows(
        keys_df.groupBy("key0").count(), ["key0"], weight="count"
    )
    boundary_group = group_counts.at({"boundary": n_expr}).first()
    if boundary_group is None:
        return "false"

    def to_typed_literal(row: Row, name: str) -> str:
        return f"cast({literal(str(row[name]))} AS {dict(keys_df.dtypes)[name]})"

    group_df = keys_df.filter(f"key0 = {to_typed_literal(boundary_group, 'key0')}")
    if boundary_group["count"] <= ordering.ONE_TASK_ROWS:
        boundary_row = (
            group_df.orderBy(*keys_df.columns).offset(boundary_group.offset).first()
        )
    else:
        boundary_row = (
            ordering.RangePartitionedRows(group_df, keys_df.columns)
            .at({"it": str(boundary_group.offset)})
            .first()
        )
    condition = "false"
    for key, name in reversed(list(zip(sort_keys, keys_df.columns, strict=True))):
        bound = to_typed_literal(boundary_row, name)
        condition = f"({key} < {bound} OR {key} = {bound} AND {condition})"
    return condition
