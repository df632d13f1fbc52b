"""A small invented data folder whose expected report was worked out by hand.

All names, codes and quantities are made up for the tests.  Each table is
written as Parquet with the same column names as the sheet exports.
"""

from __future__ import annotations

import copy
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

LOG_COLUMNS = ["row_no", "customer", "farm", "pond", "date", "harvest_type", "harvest_type_2", "deleted", "harvest_status"]
LOG_ROWS = [
    [1, "Ash", "A1", "1", "2024-01-01", "", "", "", ""],
    [2, "Ash", "A1", "1", "2024-02-01", "Full Harvest", "", "", ""],
    [3, "Ash", "A1", "2", "2024-01-10", "Partial", "", "", ""],
    [4, "Ash", "A1", "2", "2024-02-01", "", "", "no", ""],
    [5, "Ash", "A2", "1", "2024-03-01", "", "", "", ""],
    [6, "Ash", "A2", "1", "2024-01-01", "Full", "", "", ""],
    [7, "Birch", "B1", "1", "2024-02-01", "Full", "Partial", "", ""],
    [8, "Cedar", "K1", "1", "2024-02-01", "Partial", " FULL ", "", ""],
    [9, "Cedar", "K1", "2", "bad", "", "", "", ""],
    [10, "Dill", "D1", "1", "2024-01-01", "", "", "", ""],
    [11, "Dill", "D1", "1", "2024-02-01", "Full", "", " Yes ", ""],
    [12, "Elm", "E1", "1", "2024-01-01", "", "", "", ""],
    [13, "Elm", "E1", "1", "2024-02-01", "Full", "", "", "\th "],
    [14, "Elm", "E1", "1", "", "partial", "", "", ""],
    [15, "Fir", "F1", "1", "2024-01-01", "", "", "", ""],
]
CUSTOMER_COLUMNS = ["row_no", "customer_name", "farm_name_with_code", "zone", "customer_code", "customer_id"]
CUSTOMER_ROWS = [
    [1, "Ash", "A1", "North", "C1", "X9"],
    [2, "Ash", "A2", " South ", " C1 ", ""],
    [3, "Birch", "B1", "North", "NaN", "C2"],
    [4, "Cedar", "K1", "East", "C3", ""],
    [5, "Dill", "D1", "", "C4", ""],
    [6, "Elm", "E1", "South", "", ""],
    [7, "Elm", "E1", "West", "C1", ""],
]
CHANGE_COLUMNS = ["row_no", "valid_from", "customer_name", "farm_name_with_code", "zone", "customer_code"]
SALES_COLUMNS = ["row_no", "date", "item_no", "item_description", "customer_code", "quantity"]
SALES_ROWS = [
    [1, "2024-01-05", "PRO-2", "Zyme", "C1", "10"],
    [2, "2024-01-01", " pro-1", "Bio 1.5, L", "C1", "4"],
    [3, "2024-01-31", "PRO-9", "Zyme", "C1", "-3"],
    [4, "2024-01-10", "PRO-1", "Bio 1.5, L", "C2", "n/a"],
    [5, "2024-01-11", "PRO-2", "Zyme", "C2", "2.5"],
    [6, "2024-01-12", "FEED-1", "Feed", "C1", "99"],
    [7, "2024-01-13", "PRO-3", "Clear", "C3", "8"],
    [8, "2024-01-14", "PRO-2", "Zyme", "", "6"],
    [9, "2024-02-01", "PRO-4", "Late", "C1", "5"],
    [10, "bad", "PRO-2", "Zyme", "C1", "7"],
    [11, "2024-01-15", "PRO-2", "Zyme", "C4", "1"],
]

GOLDEN_PARAMS = {"start": "2024-01-01", "end": "2024-01-31"}

GOLDEN_STATUS = {
    ("Ash", "A1", "1"): "Full H",
    ("Ash", "A1", "2"): "Partial H",
    ("Ash", "A2", "1"): "Running",
    ("Birch", "B1", "1"): "Partial H",
    ("Cedar", "K1", "1"): "Full H",
    ("Dill", "D1", "1"): "Running",
    ("Elm", "E1", "1"): "Partial H",
    ("Fir", "F1", "1"): "Running",
}

GOLDEN_CSV = (
    "Selected Date Range,2024-01-01 to 2024-01-31\n"
    "\n"
    "North\n"
    'Customer Name,Farm Name with Code,Zyme,"Bio 1.5, L",Clear,Total\n'
    "Ash,A1,7,4,0,11\n"
    "Birch,B1,2.5,0,0,2.5\n"
    "\n"
    "South\n"
    'Customer Name,Farm Name with Code,Zyme,"Bio 1.5, L",Clear,Total\n'
    "Ash,A2,7,4,0,11\n"
    "Elm,E1,0,0,0,0\n"
    "\n"
)


class Sheets:
    """Mutable copies of the three golden tables, written on demand to a new folder."""

    def __init__(self):
        self.log = copy.deepcopy(LOG_ROWS)
        self.customers = copy.deepcopy(CUSTOMER_ROWS)
        self.sales = copy.deepcopy(SALES_ROWS)
        self.log_columns = list(LOG_COLUMNS)
        self.customer_columns = list(CUSTOMER_COLUMNS)
        self.sales_columns = list(SALES_COLUMNS)

    @staticmethod
    def _write(path: str, columns: list[str], rows: list[list]) -> None:
        data = {c: [r[i] for r in rows] for i, c in enumerate(columns)}
        fields = [pa.field(c, pa.int64() if c == "row_no" else pa.string()) for c in columns]
        pq.write_table(pa.table(data, schema=pa.schema(fields)), path)

    def write(self) -> str:
        folder = tempfile.mkdtemp(prefix="pondreport-sheets-")
        self._write(os.path.join(folder, "pond_log.parquet"), self.log_columns, self.log)
        self._write(os.path.join(folder, "customer_list.parquet"), self.customer_columns, self.customers)
        self._write(os.path.join(folder, "sales_details.parquet"), self.sales_columns, self.sales)
        # The pilot sheets have the same columns, and the list's history starts without entries.
        self._write(os.path.join(folder, "cycle_log.parquet"), self.log_columns, self.log)
        self._write(os.path.join(folder, "cycle_sales.parquet"), self.sales_columns, self.sales)
        self._write(os.path.join(folder, "customer_changes.parquet"), CHANGE_COLUMNS, [])
        return folder

    def set(self, table: str, row_no: int, column: str, value) -> "Sheets":
        rows, columns = {"log": (self.log, self.log_columns), "customers": (self.customers, self.customer_columns), "sales": (self.sales, self.sales_columns)}[table]
        for r in rows:
            if r[0] == row_no:
                r[columns.index(column)] = value
        return self
