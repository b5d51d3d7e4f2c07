"""Campaign runs that start from CSV files, and nightly runs over delivered files."""

import os

import pytest

from basketflow import schemas
from basketflow.plans import nightly
from basketflow.sources.inputs import read_raw_csv

NAMES = list(schemas.RAW_COLUMNS)


def write_csv(path, columns, rows):
    def cell(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    lines = [",".join(columns)] + [",".join(cell(row.get(c)) for c in columns) for row in rows]
    path.write_text("\n".join(lines) + "\n", newline="")


def test_csv_cells_and_column_orders(spark, tmp_path):
    # Made-up rows with every kind of cell that CSV must quote.
    odd = {"session_id": " s,1 ", "user_id": 'a "b"', "event_type": "", "price": None, "referrer": "two\nlines\r\nmore",
           "product_id": "back\\slash", "product_metadata": '{"category":"Toys, big"}', "timestamp": "\t", "user_metadata": '"'}
    write_csv(tmp_path / "a.csv", NAMES, [odd])
    write_csv(tmp_path / "b.csv", NAMES[::-1], [odd, {}])
    rows = [r.asDict() for r in read_raw_csv(spark, str(tmp_path)).collect()]
    empty = dict.fromkeys(NAMES)
    assert sorted(map(str, rows)) == sorted(map(str, [{c: odd[c] for c in NAMES}, {c: odd[c] for c in NAMES}, empty]))
