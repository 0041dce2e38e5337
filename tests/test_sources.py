"""Tests for raw file readers and table storage. Corrupt input files are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadloom.fleet import Fleet
from loadloom.jobs import ingest
from loadloom.jobs.workspace import Workspace
from loadloom.plans.ingest import meter_file_accounts, unreadable_workbooks
from loadloom.sources import storage, tables, workbooks
from loadloom.sources.merged_table import MergedTable
from loadloom.sources.meter_csv import read_meter_folder
from loadloom.sources.raw import RawInputs
from tests.builders import make_input_df, make_workbook, write_inputs
from tests.compare import assert_same_rows, to_sorted_tuples


def write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", " outer ", '"quoted", too', "a\nb", "a\r\nb\r", "back\\"]
    texts += ["#1", "\\N", "가" * 9999]
    rows = [(text, 1 / 3, datetime(2022, 3, 13, 2), None) for text in texts]
    schema = {
        "text": "string",
        "x": "double",
        "at": "timestamp_ntz",
        "absent": "double",
    }
    original_df = tables.literal_table(spark, rows, schema)
    tables.write_csv(original_df, str(tmp_path))
    assert_same_rows(tables.read_csv(spark, str(tmp_path), schema), original_df)


def test_write_table_overwrites_output_and_supports_single_precision(spark, tmp_path):
    df = spark.range(5).selectExpr("id / 2 AS x")
    tables.write_table(df, str(tmp_path))
    tables.write_table(df.filter("x < 1"), str(tmp_path), single_precision=True)
    assert to_sorted_tuples(
        tables.read_table(spark, str(tmp_path), {"x": "float"})
    ) == [(0.0,), (0.5,)]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = storage.materialize(spark.range(3))
    shared_dir = storage.get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_meter_file_summary_includes_every_csv(spark, tmp_path):
    lines = ["\ufeff999", "date,`0:15,0:0,total", "20220101,1,2,3", "", "date,0:15"]
    write_file(tmp_path / "7/101.csv", "\r\n".join(lines) + "\r\n")
    write_file(tmp_path / "7/102.csv", "\nday,23:45\n20220102,x\n20220102, -1.5 ,9")
    write_file(tmp_path / "8/101.csv", "101\ndate,0:00\n")
    write_file(tmp_path / "8/notes.txt", "not\na\nmeter file")
    first_ts = datetime(2022, 1, 1)
    last_ts = datetime(2022, 1, 2, 23, 45)
    assert to_sorted_tuples(meter_file_accounts(spark, str(tmp_path))) == [
        (7, 101, 3, 9, 2, 2, 3.0, first_ts, first_ts.replace(minute=15)),
        (7, 102, 2, 2, 2, 1, -1.5, last_ts, last_ts),
        (8, 101, 0, 0, 0, 0, None, None, None),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    lines = [
        "longer than a split" * 40,
        *(f"line {n}" * (n % 4) for n in range(2, 400)),
    ]
    write_file(tmp_path / "5.csv", "\n".join(lines) + "\n")
    lines_df, files_df = read_meter_folder(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "128m")
    assert (
        to_sorted_tuples(lines_df, "line_no", "line_text")
        == list(enumerate(lines, 1))[2:]
    )
    assert to_sorted_tuples(files_df, "customer_id", "first_line", "header_text") == [
        (5, *lines[:2])
    ]


@pytest.mark.parametrize("inline", [False, True])
def test_station_workbooks_are_parsed_by_header_from_first_sheet(spark, inline):
    sheet_rows = [
        ["City", "Total Quantity", "Customer ID", "Business Type", "Customer ID"]
        + [None] * 22
        + ["Contract Power (kW)"],
        ["Harun-si", " 3.0 ", 5000000001, " <depot> ", 1] + [None] * 22 + [7.5],
        [],
        ["", None, ""],
        [None, 2.5, "none", 12, 2],
        [None] * 9 + ["a remark under no heading"],
    ]
    content = make_workbook(
        {"First": sheet_rows, "Second": [["Customer ID"], [9]]}, inline
    )
    kinds = enumerate(["participants", "locations", "other"], 1)
    uploads = [(workbook_id, kind, "a.xlsx", content) for workbook_id, kind in kinds]
    parsed_df = workbooks.parse_station_rows(
        workbooks.extract_station_sheets(make_input_df(spark, "workbooks", uploads))
    )
    columns = [
        "workbook_id",
        "row_no",
        "customer_id",
        "business_type",
        "total_quantity",
    ]
    assert to_sorted_tuples(parsed_df, *columns, "contract_power_kw", "city") == [
        (1, 2, 5000000001, " <depot> ", 3, 7.5, None),
        (1, 5, None, "12", None, None, None),
        (1, 6, None, None, None, None, None),
        (2, 2, 5000000001, None, None, None, "Harun-si"),
        (2, 5, None, None, None, None, None),
        (2, 6, None, None, None, None, None),
    ]


def test_parses_cells_with_missing_references_rich_text_and_booleans(spark):
    sheet = """<row><c t="inlineStr"><is><r><t>Ci</t></r><r><t>ty</t></r>
                                         <rPh><t>x</t></rPh></is></c>
                    <c t="str"><v>Customer ID</v></c></row>
               <row><c t="inlineStr"><is><t>a_x000D_b</t></is></c><c t="b"><v>1</v></c></row>"""
    uploads_df = make_input_df(
        spark, "workbooks", [(1, "locations", "a", make_workbook({"Only": sheet}))]
    )
    parsed_df = workbooks.parse_station_rows(
        workbooks.extract_station_sheets(uploads_df)
    )
    assert to_sorted_tuples(parsed_df, "row_no", "city", "customer_id") == [
        (2, "a\rb", None)
    ]


def test_dr_ingest_reads_all_sheets_and_reports_corrupt_workbooks(spark, tmp_path):
    april_rows = [["Event Time", "Customer ID", "Event Date"], [13.5, 1, "20210405.0"]]
    april_rows.append(["13:00", 1.5, 3])
    may_rows = [["Performance (kWh)", "Customer ID"], [" -2 ", 2]]
    valid_xlsx = make_workbook({"April": april_rows, "Blank": [], "May": may_rows})
    contents = [
        valid_xlsx,
        valid_xlsx[:-40],
        b"",
        make_workbook({"April": april_rows, "Broken": "<row>"}),
    ]
    uploads = [
        (workbook_id, "performance", "a.xlsx", data)
        for workbook_id, data in enumerate(contents)
    ]
    input_dir = write_inputs(tmp_path, workbooks=uploads)
    workspace = Workspace(spark, input_dir)
    assert to_sorted_tuples(ingest.ingest_dr_workbooks(workspace)) == [
        (0, "April", 2, 1, 20210405, 13.5, None),
        (0, "April", 3, None, 3, None, None),
        (0, "May", 2, 2, None, None, -2.0),
    ]
    assert workspace.has("reports", "unreadable_workbooks", "dr_records")
    assert to_sorted_tuples(unreadable_workbooks(spark, input_dir), "workbook_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_build_accepts_raw_files_in_place_of_tables(spark, tmp_path):
    write_file(tmp_path / "meters/1.csv", "1\ndate,0:00,0:15,1:00\n20210101,1,2,\n")
    write_file(tmp_path / "meters/2.csv", "2\ndate,0:00\n20210101,5\n")
    write_file(
        tmp_path / "participants/a.xlsx",
        make_workbook({"A": [["Customer ID", "7kW Charger"], [1, 2]]}),
    )
    write_file(
        tmp_path / "locations/a.xlsx",
        make_workbook({"A": [["Customer ID", "City"], [1, "morae-si"]]}),
    )
    events = [
        ["Customer ID", "Event Date", "Event Time", "Performance (kWh)"],
        [1, 20210101, 1, 4],
    ]
    write_file(tmp_path / "performance/a.xlsx", make_workbook({"A": events}))
    write_file(
        tmp_path / "holidays.csv", "holiday_date,holiday_name\n2021-01-01,New Year\n"
    )
    period = {"start_epoch": 1609426800, "end_epoch": 1609430400, "step_seconds": 3600}
    payload = {"payload_id": 1, "city": "Morae-Si", "temperature_c": [3.5], **period}
    write_file(tmp_path / "weather/a.json", json.dumps(payload))

    workspace = Workspace(spark, str(tmp_path))
    hourly_df = ingest.build_hourly(workspace)
    columns = [
        "hour(timestamp_hour)",
        "load_kwh_hourly",
        "dr_performance_kwh_hourly",
        "charger_7kw",
    ]
    assert to_sorted_tuples(hourly_df, *columns) == [
        (0, 3.0, None, 2),
        (1, None, 4.0, 2),
    ]
    skipped_df = spark.read.csv(
        workspace.path("reports/build/skipped_stations"), header=True
    )
    assert to_sorted_tuples(skipped_df) == [("2", "1", "1")]
    joined_df = Fleet(spark, str(tmp_path)).cleaned_with_weather
    assert to_sorted_tuples(
        joined_df.filter("is_holiday"), "hour", "temperature_c"
    ) == [(0, 3.5), (1, None)]
    assert ingest.ingest_station_workbooks(workspace).count() == 2


def test_validation_rejects_missing_inputs_and_type_mismatches(spark, tmp_path):
    raw = RawInputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="holidays"):
        raw.check(["holidays"])
    invalid_df = tables.literal_table(
        spark, [(str(date(2022, 1, 1)),)], {"holiday_date": "string"}
    )
    tables.write_table(invalid_df, str(tmp_path / "holidays.parquet"))
    with pytest.raises(ValueError, match="holiday_date should be date but is string"):
        raw.check(["holidays"])


def test_batch_merge_is_idempotent_and_atomic(spark, tmp_path):
    def open_table() -> MergedTable:
        schema = {"k": "bigint", "n": "bigint"}
        return MergedTable(spark, str(tmp_path), schema, sum_by_key)

    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    def make_batch(count_expr: str = "1L"):
        return spark.range(2).selectExpr("id AS k", f"{count_expr} AS n")

    assert open_table().read().isEmpty()
    with pytest.raises(Exception, match="stopped"):
        open_table().merge("1", make_batch("if(id = 1, raise_error('stopped'), 1L)"))
    assert open_table().read().isEmpty()
    for batch_count in range(1, 8):
        for _ in range(2):
            open_table().merge(str(batch_count), make_batch())
        assert to_sorted_tuples(open_table().read()) == [
            (0, batch_count),
            (1, batch_count),
        ]
        assert (
            len(open_table().superseded_folders())
            == batch_count - batch_count.bit_count()
        )
    open_table().compact()
    open_table().merge("7", make_batch())
    assert len({Path(path).parent for path in open_table().read().inputFiles()}) == 1
    open_table().merge("8", make_batch())
    assert to_sorted_tuples(open_table().read()) == [(0, 8), (1, 8)]
