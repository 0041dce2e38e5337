"""Read uploaded .xlsx workbooks. Tasks unzip the files; Spark SQL maps cells to typed columns."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, xxhash64

from loadloom.functions.literals import literal
from loadloom.functions.parsing import parse_as_type
from loadloom.schemas import (
    LOCATION_ATTRIBUTES,
    PARTICIPANT_ATTRIBUTES,
    STATION_KEY_SCHEMA,
)
from loadloom.sources import xlsx

# Pickle the parser module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Maps each column name to its header in the source sheets.
COLUMN_HEADERS = {
    "customer_id": "Customer ID",
    "public_private": "Public/Private",
    "business_type": "Business Type",
    "contract_type": "Contract Type",
    "detailed_type": "Detailed Type",
    "contract_power_kw": "Contract Power (kW)",
    "total_quantity": "Total Quantity",
    "charger_7kw": "7kW Charger",
    "charger_8kw": "8kW Charger",
    "other_slow_charger": "Other Slow Charger",
    "charger_50kw": "50kW Charger",
    "other_fast_charger": "Other Fast Charger",
    "participate_program": "Participate Program",
    "province": "Province",
    "city": "City",
    "address": "Address",
    "event_date": "Event Date",
    "event_time": "Event Time",
    "performance_kwh": "Performance (kWh)",
}

STATION_ATTRIBUTES_BY_KIND = {
    "participants": PARTICIPANT_ATTRIBUTES,
    "locations": LOCATION_ATTRIBUTES,
}
SETTLEMENT_KIND = "performance"

_SETTLEMENT_SCHEMA = {
    **STATION_KEY_SCHEMA,
    "event_date": "bigint",
    "event_time": "double",
    "performance_kwh": "double",
}
_SHEET_ROWS_SCHEMA = (
    "workbook_id bigint, workbook_kind string, file_name string, "
    "source_sheet string, row_no int, cells map<string, string>, error string"
)


def read_workbook_folder(
    spark: SparkSession, folder: str, workbook_kind: str
) -> DataFrame:
    """Recursively read all .xlsx files in a folder into the ``workbooks`` table schema."""
    reader = spark.read.options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
    return reader.load(folder, format="binaryFile").select(
        xxhash64("path").alias("workbook_id"),
        lit(workbook_kind).alias("workbook_kind"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def extract_sheet_rows(workbooks_df: DataFrame, *, every_sheet: bool) -> DataFrame:
    """Extract non-empty rows with cells keyed by header, or an error row per unreadable workbook."""
    files_df = workbooks_df.select(
        "workbook_id", "workbook_kind", "file_name", "file_bytes"
    )
    return files_df.mapInArrow(
        partial(xlsx.unpack, every_sheet=every_sheet), _SHEET_ROWS_SCHEMA
    )


def extract_station_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Extract rows from the first sheet of each participant and location workbook."""
    is_station_workbook = col("workbook_kind").isin(*STATION_ATTRIBUTES_BY_KIND)
    return extract_sheet_rows(
        workbooks_df.filter(is_station_workbook), every_sheet=False
    )


def extract_settlement_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Extract rows from all sheets of demand-response workbooks (one settlement per sheet)."""
    return extract_sheet_rows(
        workbooks_df.filter(col("workbook_kind") == SETTLEMENT_KIND), every_sheet=True
    )


def unreadable_workbooks(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the workbooks that could not be read, with their errors."""
    failed_df = sheet_rows_df.filter(col("error").isNotNull())
    return failed_df.select("workbook_id", "workbook_kind", "file_name", "error")


def parse_station_rows(sheet_rows_df: DataFrame) -> DataFrame:
    """Parse typed station rows. Attributes that belong to another workbook kind are null."""
    attribute_exprs = [
        f"if(workbook_kind = '{workbook_kind}', {_typed_cell_expr(name, dtype)}, NULL) AS {name}"
        for workbook_kind, schema in STATION_ATTRIBUTES_BY_KIND.items()
        for name, dtype in schema.items()
    ]
    customer_id_expr = f"{_typed_cell_expr('customer_id', 'bigint')} AS customer_id"
    readable_df = sheet_rows_df.filter("error IS NULL")
    return readable_df.selectExpr(
        "workbook_id", "row_no", "workbook_kind", customer_id_expr, *attribute_exprs
    )


def parse_settlement_rows(sheet_rows_df: DataFrame) -> DataFrame:
    """Parse typed demand-response records with their source sheet. Dates are not validated here."""
    value_exprs = [
        f"{_typed_cell_expr(name, dtype)} AS {name}"
        for name, dtype in _SETTLEMENT_SCHEMA.items()
    ]
    readable_df = sheet_rows_df.filter("error IS NULL")
    return readable_df.selectExpr("workbook_id", "source_sheet", "row_no", *value_exprs)


def _typed_cell_expr(name: str, dtype: str) -> str:
    return parse_as_type(f"cells[{literal(COLUMN_HEADERS[name])}]", dtype)
