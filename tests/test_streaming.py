"""Check that live tables produce the same results regardless of arrival order or restarts."""

from __future__ import annotations
from random import Random

import pyarrow.parquet as pq
import pytest

from loadloom.fleet import Fleet
from loadloom.operators.cleaning import outlier_stats
from loadloom.plans import sql
from loadloom.sources.storage import materialize
from loadloom.streaming import live_tables
from loadloom.streaming.sources import read_landing_stream, replay_as_stream
from tests.builders import make_arrow_input, make_meter_file_row
from tests.compare import to_sorted_tuples

LIVE_TABLE_FACTORIES = {
    "stream_hourly_load": lambda folder, fleet: live_tables.HourlyLoad(
        folder, fleet.raw
    ),
    "stream_dr_load": lambda folder, fleet: live_tables.EventLoad(folder, fleet.raw),
    "stream_recent_history": lambda folder, fleet: live_tables.RecentHistory(
        folder, fleet.raw
    ),
    "stream_station_quality": lambda folder, fleet: live_tables.StationQuality(
        folder, fleet.raw
    ),
    "stream_outlier_alerts": lambda folder, fleet: live_tables.OutlierAlerts(
        folder, fleet.raw, materialize(outlier_stats(fleet.repaired))
    ),
}


def test_stream_picks_up_headers_added_after_start(spark, tmp_path):
    headers_dir = tmp_path / "load_files.parquet"
    landing_dir = tmp_path / "landing"
    headers_dir.mkdir()
    landing_dir.mkdir()
    live_table = live_tables.HourlyLoad(
        str(tmp_path / "live"), Fleet(spark, str(tmp_path)).raw
    )
    query = live_table.start(
        read_landing_stream(spark, str(landing_dir), "load_days"), every="0 seconds"
    )
    try:
        for file_id in (1, 2):
            header_table = make_arrow_input(
                "load_files", [make_meter_file_row(file_id, f"date,{file_id}:00")]
            )
            pq.write_table(header_table, headers_dir / f"{file_id}.parquet")
            lines_table = make_arrow_input(
                "load_days", [(7, file_id, 3, "20220101,1.5")]
            )
            pq.write_table(lines_table, landing_dir / "_arriving")
            (landing_dir / "_arriving").rename(landing_dir / f"{file_id}.parquet")
            # The first call may return based on a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        live_table.result(), "hour(timestamp_hour)", "load_kwh_hourly"
    ) == [(1, 1.5), (2, 1.5)]


def test_replay_delivers_each_row_once_across_micro_batches(spark, odd_dir, tmp_path):
    raw, batch_sizes = Fleet(spark, odd_dir).raw, []
    writer = replay_as_stream(raw, "dr_records").writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == raw.read("dr_records").count()


def test_buffers_lines_until_header_arrives_and_merges_late_batch_without_rewrite(
    spark, tmp_path
):
    headers_dir = tmp_path / "load_files.parquet"
    landing_dir = tmp_path / "landing"
    headers_dir.mkdir()
    landing_dir.mkdir()
    live_table = live_tables.HourlyLoad(
        str(tmp_path / "live"), Fleet(spark, str(tmp_path)).raw
    )

    def ingest_batch(header_id: int, *file_ids: int) -> list[tuple]:
        header_table = make_arrow_input(
            "load_files", [make_meter_file_row(header_id, f"date,{header_id}:00")]
        )
        lines_table = make_arrow_input(
            "load_days", [(7, file_id, header_id, "20220101,1") for file_id in file_ids]
        )
        pq.write_table(header_table, headers_dir / f"{header_id}.parquet")
        pq.write_table(lines_table, landing_dir / f"{header_id}.parquet")
        result_df = live_table.catch_up(
            read_landing_stream(spark, str(landing_dir), "load_days")
        )
        return to_sorted_tuples(result_df, "hour(timestamp_hour)", "load_kwh_hourly")

    assert ingest_batch(1, 1, 2) == [(1, 1)]
    assert to_sorted_tuples(live_table.waiting_lines(), "file_id") == [(2,)]
    assert ingest_batch(2, 1) == [(1, 2), (2, 1)]
    assert live_table.waiting_lines() is None
    compacted_files = set(live_table.result().inputFiles())
    assert ingest_batch(3, 2) == [(1, 2), (2, 2)]
    assert compacted_files < set(live_table.result().inputFiles())

    assert len(live_table.table.superseded_folders()) == 1
    live_table.table.drop_superseded()
    assert (
        live_table.table.superseded_folders() == [] and live_table.result().count() == 2
    )
