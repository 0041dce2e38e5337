"""Lag and rolling-window features computed from each station's load history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loadloom.functions.binning import clip
from loadloom.functions.clock import time_diff, add_interval
from loadloom.operators.hourly import STATION_ORDERED_WINDOW
from loadloom.operators.shaping import with_columns, named

LAGS = (1, 2, 3, 24, 168)
WINDOWS = {"6h": 6, "12h": 12, "24h": 24, "7d": 168}
MAX_LOAD_RATIO = 10

# Maximum number of blocks to merge per window, provided a suitable shorter window exists.
_MAX_BLOCKS = 7


class _BlockMoments(NamedTuple):
    """SQL expressions for the count, mean and sum of squared deviations of consecutive loads."""

    size: str
    mean: str
    scatter: str

    @classmethod
    def of_load(cls, load_col: str) -> _BlockMoments:
        return cls(f"int({load_col} IS NOT NULL)", load_col, "0")

    @classmethod
    def in_columns(cls, width: int, offset: int = 0) -> _BlockMoments:
        return cls(*[f"_{field}_{width}_{offset}" for field in cls._fields])


def add_history_features(
    capped: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Mapping[str, int] = WINDOWS,
    *,
    leak_current: bool = False,
) -> DataFrame:
    """Add lags of ``target`` and its rolling mean and sample standard deviation over prior rows.

    Lags and windows are row-based, so they span time gaps. ``leak_current`` ends each window on
    the current row; use it only to demonstrate how target leakage inflates model scores.

    Spark recomputes a sliding frame for every row. To avoid that cost, each window is merged from
    a few lagged copies of a shorter one, e.g. a week from 7 daily blocks rather than 168 rows.
    """
    feature_exprs = {f"load_lag_{n}h": f"_load{n}" for n in lags}
    widths_by_block_size = _group_widths_by_block_size(sorted(windows.values()))
    first_lag = 0 if leak_current else 1
    row_lags = range(first_lag, first_lag + max(widths_by_block_size.get(1, [0])))
    df = capped.selectExpr(
        "*",
        *[
            f"lag(target, {n}) {STATION_ORDERED_WINDOW} AS _load{n}"
            for n in sorted({*lags, *row_lags})
        ],
    )
    for block_size, widths in widths_by_block_size.items():
        if block_size == 1:
            blocks = [_BlockMoments.of_load(f"_load{n}") for n in row_lags]
        else:
            blocks = [
                _BlockMoments.in_columns(block_size, offset)
                for offset in range(0, max(widths), block_size)
            ]
            lag_exprs = [
                f"lag({source}, {index * block_size}) {STATION_ORDERED_WINDOW} AS {name}"
                for index, block in enumerate(blocks[1:], 1)
                for source, name in zip(blocks[0], block, strict=True)
            ]
            df = df.selectExpr("*", *lag_exprs)
        df = _merge_block_moments(
            df, {width: blocks[: width // block_size] for width in widths}
        )
    for name, width in windows.items():
        count, mean, sum_sq_dev = _BlockMoments.in_columns(width)
        feature_exprs[f"load_roll_mean_{name}"] = mean
        feature_exprs[f"load_roll_std_{name}"] = (
            f"if({count} > 1, sqrt({sum_sq_dev} / ({count} - 1)), NULL)"
        )
    return df.selectExpr(*capped.columns, *named(feature_exprs))


def add_time_based_history_features(
    capped: DataFrame, lags: Sequence[int] = LAGS, windows: Mapping[str, int] = WINDOWS
) -> DataFrame:
    """Like ``add_history_features``, but offsets are in clock hours and missing hours are ignored.

    Gaps are padded with null-target rows up to the maximum lookback, so one row equals one hour.
    """
    hours_to_next = time_diff(
        "timestamp_hour", f"lead(timestamp_hour) {STATION_ORDERED_WINDOW}", "hour"
    )
    gap_expr = (
        f"least(coalesce({hours_to_next} - 1, 0), {max([*lags, *windows.values()])})"
    )
    padded = _pad_hours(capped.selectExpr("*", f"{gap_expr} AS _gap"), "_gap")
    return (
        add_history_features(padded, lags, windows)
        .filter("_ahead = 0")
        .drop("_gap", "_ahead")
    )


def add_momentum_features(history: DataFrame) -> DataFrame:
    """Add the latest load change and the ratio of the previous load to its 24-hour rolling mean."""
    ratio_expr = "coalesce(try_divide(load_lag_1h, load_roll_mean_24h), 1)"
    return history.selectExpr(
        "*",
        "load_lag_1h - load_lag_2h AS load_change_1h",
        f"{clip(ratio_expr, -MAX_LOAD_RATIO, MAX_LOAD_RATIO)} AS load_ratio_24h",
    )


def get_latest_hours(hourly: DataFrame) -> DataFrame:
    """Return each station's latest rows up to the maximum lookback, ranked in ``age`` (1 = latest)."""
    age_expr = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY timestamp_hour DESC)"
    )
    return hourly.selectExpr("*", f"{age_expr} AS age").filter(
        f"age <= {max(*LAGS, *WINDOWS.values())}"
    )


def build_next_hour_rows(capped: DataFrame) -> DataFrame:
    """Build a row for each station's next hour, with history features and a null target."""
    padded = _pad_hours(get_latest_hours(capped), "int(age = 1)")
    return add_history_features(padded).filter("_ahead = 1").drop("age", "_ahead")


def _pad_hours(hourly: DataFrame, count_expr: str) -> DataFrame:
    """Insert ``count_expr`` null-target hours after each row, numbered from 1 in ``_ahead``."""
    exploded = hourly.selectExpr("*", f"explode(sequence(0, {count_expr})) AS _ahead")
    hour_expr = add_interval("timestamp_hour", "_ahead", "hour")
    return with_columns(
        exploded,
        {"timestamp_hour": hour_expr, "target": "if(_ahead = 0, target, NULL)"},
    )


def _group_widths_by_block_size(widths: Sequence[int]) -> dict[int, list[int]]:
    """Group window widths, given in ascending order, by the block size they are merged from.

    Each distinct block size costs a pass over the data, so sizes already in use are preferred.
    """
    groups: dict[int, list[int]] = {}
    for width in widths:
        divisors = [
            1,
            *(
                shorter
                for shorter in widths
                if shorter < width and width % shorter == 0
            ),
        ]
        reusable_sizes = [
            size for size in divisors if size in groups and width <= size * _MAX_BLOCKS
        ]
        groups.setdefault(max(reusable_sizes or divisors), []).append(width)
    return dict(sorted(groups.items()))


def _merge_block_moments(
    df: DataFrame, windows: Mapping[int, Sequence[_BlockMoments]]
) -> DataFrame:
    """Merge each window's block moments, allowing empty blocks (Chan, Golub and LeVeque, 1979).

    Block means are centred on the first non-null one. This avoids catastrophic cancellation and
    gives a variance of exactly 0 for constant loads.
    """
    anchor_exprs, sum_exprs, merged_exprs = {}, {}, {}
    for width, blocks in windows.items():
        anchor, delta_sum, square_sum = (
            f"_{name}_{width}" for name in ("anchor", "shift", "squares")
        )
        merged = _BlockMoments.in_columns(width)
        anchor_exprs[anchor] = f"coalesce({', '.join(block.mean for block in blocks)})"
        terms_by_col = {merged.size: [], delta_sum: [], square_sum: []}
        for count, mean, sum_sq_dev in blocks:
            delta = f"({mean} - {anchor})"
            terms_by_col[merged.size].append(count)
            terms_by_col[delta_sum].append(f"{count} * {delta}")
            terms_by_col[square_sum].append(
                f"{sum_sq_dev} + {count} * {delta} * {delta}"
            )
        sum_exprs |= {
            name: " + ".join(f"coalesce({t}, 0)" for t in terms)
            for name, terms in terms_by_col.items()
        }
        merged_exprs[merged.mean] = f"{anchor} + try_divide({delta_sum}, {merged.size})"
        merged_exprs[merged.scatter] = (
            f"{square_sum} - try_divide({delta_sum} * {delta_sum}, {merged.size})"
        )
    for exprs in (anchor_exprs, sum_exprs, merged_exprs):
        df = df.selectExpr("*", *named(exprs))
    return df
