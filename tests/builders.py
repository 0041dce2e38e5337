"""Builders for raw test inputs. All stations, addresses, readings and data errors are synthetic."""

from __future__ import annotations

import io
import math
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from loadloom.schemas import RAW_INPUT_SCHEMAS, WEATHER_MEASURES, to_ddl

QUARTERS = [f"{hour}:{minute:02d}" for hour in range(24) for minute in (0, 15, 30, 45)]
HEADER = ",".join(["date", *QUARTERS])

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "-",
    ".",
    "1.2.3",
    "1d",
    "0x1p3",
    "1.5\n",
    "\t2",
    "１",
]
_VALID_NUMERIC_STRINGS = [" 1.5 ", "+.75", "2.", "125e-2", "-3", "-0", "400"]


def make_arrow_input(name: str, rows: list) -> pa.Table:
    """Build a raw input as an Arrow table from dicts or tuples. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in RAW_INPUT_SCHEMAS[name].items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, name: str, rows: list):
    """Build a raw input as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_input(name, rows), to_ddl(RAW_INPUT_SCHEMAS[name])
    )


def write_inputs(folder: Path, **inputs: list) -> str:
    """Write all raw inputs as Parquet. Omitted inputs are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for name in RAW_INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_input(name, inputs.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_meter_file_row(
    file_id: int, header: str | None = HEADER, received_at: str = "2022-08-01"
) -> tuple:
    """Build a row of ``load_files``."""
    return file_id, 1, datetime.fromisoformat(received_at), None, header


def make_hourly_range(start: str, count: int) -> list[datetime]:
    """Return ``count`` consecutive hourly timestamps beginning at ``start``."""
    return [
        datetime.fromisoformat(start) + timedelta(hours=hour) for hour in range(count)
    ]


def write_dirty_fleet(folder: Path) -> str:
    """Write a small fleet with many data quality issues, dated around the train/test split."""
    rng = Random(7)
    headers = [
        HEADER,
        ",".join(
            [
                "",
                *(f" `{label}:00 " for label in QUARTERS[24:] + QUARTERS[:24]),
                "total",
            ]
        ),
        ",".join(["date", *QUARTERS[1:], "24:00"]),
        ",".join(
            ["day", *QUARTERS[::2], *["7:5"] * 6, "7:60", "", "007:00", "8:15:x:y"]
        ),
        "date",
        "date,total",
        None,
    ]
    files = [
        make_meter_file_row(file_id, header, f"2022-0{7 + file_id % 3}-05")
        for file_id, header in enumerate(headers)
    ]
    lines = []

    def make_reading(station: int, slot: int) -> str:
        if rng.random() < 0.03:
            return rng.choice(_INVALID_NUMERIC_STRINGS + _VALID_NUMERIC_STRINGS)
        is_active = rng.random() < 0.45 + 0.45 * math.sin(slot / 15 + station)
        return str(rng.randrange(1, 48 * (1 + station % 3)) / 16) if is_active else "0"

    def add_load_days(
        station: int, file_id: int, day_offsets: range, readings=None
    ) -> None:
        for day in day_offsets:
            values = (
                list(readings)
                if readings
                else [make_reading(station, slot) for slot in range(97)]
            )
            if not readings and rng.random() < 0.3:
                gap_start = rng.randrange(70)
                gap_length = rng.randrange(26)
                values[gap_start : gap_start + gap_length] = [""] * gap_length
            text = ",".join([f"{date(2022, 7, 1) + timedelta(day):%Y%m%d}", *values])
            lines.append((station, file_id, len(lines) + 3, text))

    for station in range(-1, 8):
        add_load_days(station, station % 4, range(-16, -9))
        add_load_days(station, station % 4, range(-7, 5))
    for _ in range(8):
        add_load_days(1, 0, range(-3, 3))
    add_load_days(8, 0, range(0, 12))
    add_load_days(9, 0, range(-12, 3), ["0.25"] * 96)
    add_load_days(10, 0, range(-12, 3), [""] * 96)
    add_load_days(11, 5, range(2))
    add_load_days(12, 0, range(-182, -179))
    add_load_days(99, 0, range(2))
    for file_id in (4, 6, 404):
        add_load_days(2, file_id, range(1))
    malformed_lines = [
        "",
        HEADER,
        "20220230,1",
        "00000101,1",
        "2022-07-01,1",
        " 20220702 ,-9,x",
        "20220703",
    ]
    lines += [(3, 0, 10_000 + i, text) for i, text in enumerate(malformed_lines)]

    categories = [
        "24h depot",
        " 24H DEPOT\t",
        "hire-a-van",
        "Café o'neil\u3000",
        None,
        " ",
        "all",
    ]
    tariffs = ["Business", None, "fleet, non-residential", "  RESIDENTIAL (low)"] + [
        "b"
    ] * 10
    participants = [
        (station, "open", categories[station % 7], tariffs[station], None)
        + (
            ["7", " 50.5", "1e2", "22", "tbd"][station % 5],
            ["1", "3.0", "4", "2"][station % 4],
        )
        + ("2.5", "40000", None, str(station % 2), "0")
        for station in range(-1, 14)
    ]
    cities = ["Harun-si", " MORAE-SI\t", None, "Byeolsem-gun", "Morae-si"]
    addresses = [
        '1, "Quay"',
        "",
        None,
        " two\r\nlines ",
        "공원 \\",
        "shared",
        "shared",
        "pole",
    ]
    locations = [
        (station, None, "Onsaem-do", cities[station % 5], addresses[station % 8])
        for station in (*range(11), 77)
    ]
    gazetteer = [
        ('1, "Quay"', 33.1, 126.95),
        ("", 33.9, 126.3),
        ("공원 \\", 33.5, None),
        ("shared", 33.5, 126.97),
        ("pole", 90.0, 0.0),
        ("Morae-si, Onsaem-do, South Korea", 33.25, 126.56),
    ]
    dr_records = [
        (
            rng.choice([None, 99, *range(6)]),
            rng.choice(
                ["20220625", "20220701.0", "2.0220702e7", "20220631", "220701", None]
            ),
            rng.choice(
                ["13", "13.75", "24", "-1", "-0.5", "13:00", "40000", "32767.9", None]
            ),
            rng.choice(["1.5", "-2", "pending", None]),
            "made up",
        )
        for _ in range(300)
    ]
    base_ts = int(datetime(2022, 6, 10, tzinfo=UTC).timestamp())

    def make_payload(
        payload_id: int,
        city: str,
        start_hour: int,
        n_steps: int,
        interval: int,
        n_values: int,
    ) -> tuple:
        def make_measurement() -> float | None:
            invalid_value = rng.choice([None, math.nan, math.inf])
            return (
                invalid_value
                if rng.random() < 0.01
                else max(rng.randrange(-20, 60), 0) / 4
            )

        start_ts = base_ts + start_hour * 3600
        series = [
            [make_measurement() for _ in range(n_values)] for _ in WEATHER_MEASURES
        ]
        return (
            payload_id,
            city,
            start_ts,
            start_ts + n_steps * abs(interval) - 7,
            interval,
            *series,
        )

    payloads = [
        make_payload(1, "Harun-Si", 0, 700, 3600, 700),
        make_payload(2, "Morae-Si", 0, 590, 3600, 580),
        make_payload(3, "Harun-Si", 400, 10, 5400, 30),
        make_payload(4, "Byeolsem-Gun", 0, 24, 3600, 24),
        make_payload(5, "Byeolsem-Gun", 1500, 5, 3600, 5)[:7],
        make_payload(6, "Morae-Si", 0, 5, 0, 5),
        make_payload(7, "Morae-Si", 0, 5, -3600, 5),
    ]
    holidays = [
        (date(2022, 6, 26), "A"),
        (date(2022, 6, 26), None),
        (date(2022, 7, 4), "B"),
    ]
    return write_inputs(
        folder,
        load_days=lines,
        load_files=files,
        participants=participants,
        station_locations=locations,
        gazetteer=gazetteer,
        dr_records=dr_records,
        weather_payloads=payloads,
        holidays=holidays,
    )


def make_workbook(sheets: dict[str, list[list] | str], inline: bool = False) -> bytes:
    """Build an .xlsx file whose worksheet parts are numbered in reverse sheet order.

    Each sheet is either a list of rows, where None omits a cell, or the raw XML of its rows.
    """
    shared_strings: list[str] = []

    def render_cell(row: int, column: int, value) -> str:
        cell_ref = f'r="{"A" * (column // 26)}{chr(65 + column % 26)}{row}"'
        if not isinstance(value, str):
            return f"<c {cell_ref}><v>{value}</v></c>"
        if inline:
            return f'<c {cell_ref} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c {cell_ref} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(row_number, column, v)
            for column, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - index}.xml"
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*r) for r in enumerate(rows, 1))
            )
            worksheet_xml = (
                f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/{part}", worksheet_xml)
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
            )
            rels_xml += f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="{part}"/>'
        workbook_xml = f'<workbook {main_ns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_ns}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()
