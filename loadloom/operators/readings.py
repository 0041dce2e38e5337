"""Parse raw meter lines into readings.

Each line has a date and one cell per time label in its file's header. There are few distinct
headers, so each is parsed once into a layout that is used to index the cells of its lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, format_string

from loadloom.functions.clock import add_interval, from_epoch
from loadloom.functions.parsing import (
    parse_compact_date,
    has_plain_cells,
    minute_of_day,
    normalize_time_label,
    parse_number,
    parse_plain_number,
)
from loadloom.operators.lanes import lookup
from loadloom.operators.shaping import (
    aggregate,
    select_columns,
    with_columns,
    named,
    unpivot_expr,
)
from loadloom.sources.tables import repartition_by_size, literal_table

QUARTERS_PER_HOUR = 4
LINE_KEY = ("customer_id", "file_id", "line_no")

# Aggregates over hourly totals: reading count, missing load count and time range.
READING_TOTAL_EXPRS = {
    "rows_total": "sum(readings)",
    "missing_rows": "sum(readings - observed_quarters)",
    "start_timestamp": f"min({add_interval('timestamp_hour', 'first_minute', 'minute')})",
    "end_timestamp": f"max({add_interval('timestamp_hour', 'last_minute', 'minute')})",
}
# Quarter-hour counts per hour. With multiple meters, more than four can be observed.
QUARTER_COUNT_EXPRS = {
    "observed_quarters": "int(observed_quarters)",
    "missing_quarters": f"int(greatest({QUARTERS_PER_HOUR} - observed_quarters, 0))",
}
HAS_TIMESTAMP = "timestamp_hour IS NOT NULL"

# Layouts are broadcast only within these limits on distinct header count and header length.
_BROADCAST_HEADERS = 256
_BROADCAST_HEADER_LENGTH = 2_000
_HEADER_DIGEST_EXPR = "unhex(md5(header_text)) AS digest"
# Spark estimates binary values at 100 bytes each, so with a binary digest it would shuffle the
# lines to join a files table of only a few MB.
_SHORT_DIGEST = "xxhash64(header_text) AS digest"

# Half of all cells are zero or empty, so skip the number regex for them.
_CELL_LOAD = (
    f"CASE WHEN cell = '0' THEN 0 WHEN cell != '' THEN {parse_number('cell')} END"
)
# Fast path: most lines contain only plain cells, which can be checked once for the whole line.
_PLAIN_LOAD_EXPR = (
    f"CASE WHEN cell = '0' THEN 0 WHEN cell != '' THEN {parse_plain_number('cell')} END"
)

_Partitioner = Callable[[DataFrame], DataFrame]


def parse_quarter_hour_readings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return one reading per line and header label. Invalid dates or labels give a null timestamp."""
    readings = _explode_layout(
        _parse_lines(lines, files), "slots", "slot_no"
    ).selectExpr(
        *LINE_KEY,
        "slot_no",
        f"{from_epoch('(day_no * 24 + hour) * 60 + minute', 'minute')} AS reading_ts",
        "get(loads, slot_no) AS load_kwh",
    )
    return readings.selectExpr("*", "load_kwh IS NULL AS load_missing_original")


def estimate_max_hours(lines: DataFrame) -> int:
    """Return an upper bound on the number of station-hours, given that each line covers one day."""
    return 24 * lines.count()


def aggregate_hourly_readings(
    lines: DataFrame,
    files: DataFrame,
    by: Sequence[str] = ("customer_id",),
    hours: int | None = None,
) -> DataFrame:
    """Aggregate readings by station (or other line columns) and ``timestamp_hour``.

    ``load_kwh_hourly`` is null if all loads are null. ``observed_quarters`` counts non-null loads,
    ``readings`` counts all readings, and ``first_minute`` and ``last_minute`` give their range
    within the hour. Readings with no timestamp are counted under a null hour, but their load is
    excluded. ``day_no`` is days since the Unix epoch. Pass the result of ``estimate_max_hours`` as
    ``hours`` if it is already known.

    Each station's rows are partitioned by day, and the output has at most one row per station and
    hour regardless of meter count, which bounds the size of downstream per-station windows.
    Large inputs are shuffled before exploding, since the raw text is smaller than the hourly rows.
    """
    hours = estimate_max_hours(lines) if hours is None else hours
    parsed_lines = _parse_lines(
        lines, files, lambda df: repartition_by_size(df, hours, *by, "day_no")
    )
    agg_exprs = {
        "load_kwh_hourly": "sum(load_kwh_hourly)",
        "observed_quarters": "sum(observed_quarters)",
        "readings": "sum(readings)",
        "first_minute": "min(first_minute)",
        "last_minute": "max(last_minute)",
    }
    return aggregate(
        _explode_hours(parsed_lines).groupBy(*by, "timestamp_hour", "day_no"), agg_exprs
    )


def preaggregate_line_hours(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute partial aggregates of up to four cells from the same line and hour, without a shuffle."""
    return _explode_hours(_parse_lines(lines, files))


def extract_line_loads(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``load_kwh`` per line and hour without a groupBy. It is null if no cell has a load."""
    merge_lambda = (
        "(total, slot_no) -> coalesce(nvl(total, 0) + get(loads, slot_no), total)"
    )
    load_expr = f"aggregate(whole.slot_nos, double(NULL), {merge_lambda})"
    hourly_loads_expr = f"transform(whole_hours, whole -> struct(whole.hour AS hour, {load_expr} AS load_kwh))"
    exploded = _explode_layout(
        _parse_lines(lines, files).filter("day_no IS NOT NULL"),
        hourly_loads_expr,
        "hour",
    )
    hour_expr = from_epoch("day_no * 24 + hour", "hour")
    return exploded.selectExpr(*LINE_KEY, f"{hour_expr} AS timestamp_hour", "load_kwh")


def aggregate_quarter_loads(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Sum load across meters by station and hour, with the quarter-hour totals in ``quarters``."""
    readings = _explode_layout(
        _parse_lines(lines, files), "slots", "slot_no"
    ).selectExpr(
        "customer_id",
        f"{from_epoch('day_no * 24 + hour', 'hour')} AS timestamp_hour",
        f"minute * {QUARTERS_PER_HOUR} DIV 60 AS quarter",
        "get(loads, slot_no) AS load_kwh",
    )
    sum_exprs = (
        f"sum(if(quarter = {quarter}, load_kwh, NULL))"
        for quarter in range(QUARTERS_PER_HOUR)
    )
    agg_exprs = {
        "load_kwh_hourly": "sum(load_kwh)",
        "quarters": f"array({', '.join(sum_exprs)})",
    }
    return aggregate(
        readings.filter(HAS_TIMESTAMP).groupBy("customer_id", "timestamp_hour"),
        agg_exprs,
    )


def summarise_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return every file with its line and reading counts, total energy and time range."""
    count_exprs = {
        "readings": "sum(readings)",
        "timed_readings": f"sum(readings) FILTER (WHERE {HAS_TIMESTAMP})",
        "observed_readings": f"sum(observed_quarters) FILTER (WHERE {HAS_TIMESTAMP})",
    }
    stat_exprs = {
        "total_kwh": "sum(load_kwh_hourly)",
        "first_ts": READING_TOTAL_EXPRS["start_timestamp"],
        "last_ts": READING_TOTAL_EXPRS["end_timestamp"],
    }
    reading_stats = aggregate(
        preaggregate_line_hours(lines, files).groupBy("file_id"),
        count_exprs | stat_exprs,
    )
    line_counts = aggregate(lines.groupBy("file_id"), {"day_lines": "count(*)"})
    summary = files.join(line_counts, "file_id", "left").join(
        reading_stats, "file_id", "left"
    )
    return summary.fillna(0, ["day_lines", *count_exprs])


def summarise_rejects(
    lines: DataFrame, files: DataFrame, participants: DataFrame
) -> DataFrame:
    """Report the reason for each rejected line and, for other lines, rejected cell counts by reason."""
    is_invalid_cell = f"cell -> {_CELL_LOAD} IS NULL AND trim(cell) != ''"
    cell_reject_exprs = {
        "bad_label": "bad_labels",
        "bad_value": f"size(filter(slice(fields, 2, greatest(size(slots), 0)), {is_invalid_cell}))",
        "short_line": "size(slots) + 1 - size(fields)",
        "surplus_fields": "size(fields) - 1 - size(slots)",
    }
    line_reject_expr = "CASE WHEN slots IS NULL THEN 'no_header' WHEN day_no IS NULL THEN 'bad_date' END"
    reject_exprs = {"lost": line_reject_expr, **cell_reject_exprs}
    checked = select_columns(
        _parse_lines(lines, files), [*LINE_KEY, *reject_exprs], reject_exprs
    )
    registered = participants.selectExpr("customer_id", "true AS known")
    checked = lookup(
        checked, registered, "customer_id", "file_id, line_no", per_partition=8
    )
    cases = {reason: {"cells": reason} for reason in cell_reject_exprs} | {
        "lost": {"cells": "int(NULL)"}
    }
    return (
        with_columns(checked, {"lost": "if(known, lost, 'no_metadata')"})
        .selectExpr(*LINE_KEY, "lost", unpivot_expr("reason", cases))
        .filter("if(lost IS NULL, cells > 0, reason = 'lost')")
        .selectExpr(*LINE_KEY, "coalesce(lost, reason) AS reason", "cells")
    )


def limit_stations(lines: DataFrame, n: int) -> DataFrame:
    """Keep the lines of the first ``n`` stations in file name order, for a trial run."""
    stations = lines.select("customer_id").dropna().distinct()
    selected = stations.orderBy(format_string("%d.csv", "customer_id")).limit(n)
    return lines.join(selected, "customer_id", "left_semi")


def _explode_hours(parsed_lines: DataFrame) -> DataFrame:
    hour_groups = _explode_layout(parsed_lines, "hour_groups", "slot_nos")
    load_exprs = {
        f"load{n}": f"get(loads, get(slot_nos, {n}))" for n in range(QUARTERS_PER_HOUR)
    }
    count_expr = " + ".join(f"int({load_col} IS NOT NULL)" for load_col in load_exprs)
    sum_expr = " + ".join(f"coalesce({load_col}, 0)" for load_col in load_exprs)
    return hour_groups.selectExpr(
        "*", "day_no * 24 + hour AS hour_no", *named(load_exprs)
    ).selectExpr(
        *LINE_KEY,
        "day_no",
        f"{from_epoch('hour_no', 'hour')} AS timestamp_hour",
        f"if(hour_no IS NOT NULL AND {count_expr} > 0, {sum_expr}, NULL) AS load_kwh_hourly",
        f"{count_expr} AS observed_quarters",
        "size(slot_nos) AS readings",
        "first_minute",
        "last_minute",
    )


def _parse_lines(
    lines: DataFrame, files: DataFrame, partitioner: _Partitioner = lambda df: df
) -> DataFrame:
    """Add each line's raw ``fields``, parsed ``loads``, epoch day ``day_no`` and header layout."""
    date_expr = parse_compact_date("substring_index(line_text, ',', 1)")
    dated_lines = lines.selectExpr("*", f"bigint(unix_date({date_expr})) AS day_no")
    fields_expr = "split(line_text, ',')"
    fast_parse, full_parse = (
        f"transform({fields_expr}, cell -> {expr})"
        for expr in (_PLAIN_LOAD_EXPR, _CELL_LOAD)
    )
    return _join_layouts(dated_lines, files, partitioner).selectExpr(
        "*",
        f"{fields_expr} AS fields",
        f"if({has_plain_cells('line_text')}, {fast_parse}, {full_parse}) AS loads",
    )


def _join_layouts(
    lines: DataFrame, files: DataFrame, partitioner: _Partitioner
) -> DataFrame:
    """Left join each line to its file's header layout, which is null if the file has no header.

    Most lines share one layout, so it is too skewed to use as a shuffle key. If there are few
    layouts, they are broadcast and the files table, which grows with the data, holds only a header
    digest. Otherwise the layouts are joined to the files first. ``partitioner`` repartitions the
    lines after the join on ``file_id``.
    """
    files_with_header = files.filter("header_text IS NOT NULL")
    headers = files_with_header.select("header_text").distinct()
    short_header_expr = (
        f"if(length(header_text) <= {_BROADCAST_HEADER_LENGTH}, header_text, NULL)"
    )
    header_rows = headers.selectExpr(_SHORT_DIGEST, short_header_expr).take(
        _BROADCAST_HEADERS + 1
    )
    header_texts = dict(header_rows).values()
    if (
        len(header_rows) > min(len(header_texts), _BROADCAST_HEADERS)
        or None in header_texts
    ):
        file_digests = files_with_header.selectExpr("file_id", _HEADER_DIGEST_EXPR)
        return partitioner(
            lines.join(
                file_digests.join(_parse_header_layouts(headers), "digest"),
                "file_id",
                "left",
            )
        )
    broadcast_headers = literal_table(
        files.sparkSession, zip(header_texts), {"header_text": "string"}
    )
    partitioned = partitioner(
        lines.join(
            files_with_header.selectExpr("file_id", _SHORT_DIGEST), "file_id", "left"
        )
    )
    return partitioned.join(
        broadcast(_parse_header_layouts(broadcast_headers, _SHORT_DIGEST)),
        "digest",
        "left",
    )


def _parse_header_layouts(
    headers: DataFrame, digest: str = _HEADER_DIGEST_EXPR
) -> DataFrame:
    return headers.selectExpr(
        digest, f"{_header_slots_expr('header_text')} AS slots"
    ).selectExpr(
        "*",
        f"{_hour_groups_expr('slots')} AS hour_groups",
        f"{_hour_positions_expr('slots')} AS whole_hours",
        "size(filter(slots, slot -> slot.hour IS NULL)) AS bad_labels",
    )


def _explode_layout(
    lines: DataFrame, layout_expr: str, required_field: str
) -> DataFrame:
    """Explode a layout array into rows. ``required_field`` must be non-null in every element."""
    # With a non-outer generator, Spark infers a filter that would parse each header again.
    return lines.selectExpr("*", f"inline_outer({layout_expr})").filter(
        f"{required_field} IS NOT NULL"
    )


def _header_slots_expr(header: str) -> str:
    """Build SQL for each time label's position, hour and minute. Invalid labels get null times."""
    labels = f"filter(split({header}, ','), (field, place) -> place > 0)"
    normalized_labels = f"transform({labels}, label -> {normalize_time_label('label')})"
    return f"""transform(
        transform({normalized_labels}, label -> {minute_of_day("label")}),
        (m, place) -> struct(place + 1 AS slot_no, int(m / 60) AS hour, m % 60 AS minute))"""


def _slots_by_hour_expr(slots: str) -> str:
    return f"transform(array_distinct({slots}.hour), h -> filter({slots}, s -> s.hour <=> h))"


def _hour_positions_expr(slots: str) -> str:
    """Build SQL that lists each hour in a header with the positions of all its slots."""
    hour_struct = "struct(shared[0].hour AS hour, shared.slot_no AS slot_nos)"
    return f"transform({_slots_by_hour_expr(slots)}, shared -> {hour_struct})"


def _hour_groups_expr(slots: str) -> str:
    """Build SQL that splits a header's slots into chunks of up to four with the same (or null) hour."""
    chunks_expr = f"""transform({_slots_by_hour_expr(slots)}, shared -> transform(
        sequence(1, size(shared), {QUARTERS_PER_HOUR}),
        place -> slice(shared, place, {QUARTERS_PER_HOUR})))"""
    return f"""transform(flatten({chunks_expr}), four -> struct(
        four[0].hour AS hour, four.slot_no AS slot_nos,
        array_min(four.minute) AS first_minute, array_max(four.minute) AS last_minute))"""
