"""Synthetic malformed and edge-case records that are appended to the sample tables for testing."""

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INVALID_NUMBERS = [
    "",
    " ",
    "- 1",
    "\t4",
    "4\n",
    "\u0664",
    *"? NaN inf 1e999 4d 0x1p3 1_0 1,5 . 1e".split(),
]
EDGE_CASE_THREES = [" 3 ", "+3", "3.", "03", "30e-1", ".3E+1", "0" * 400 + "3"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "? ",
    '"',
    '""',
    'a "b", c',
    "back\\",
    '\\"',
    "#1",
    "a\rb",
    "a\nb",
    "a\r\nb",
    "\ta",
    "\0a\0",
    "a=b",
    "null",
    "\ufeffa",
    "e\u0301",
    "\u00e9",
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    "\uff5e",
    "\U0001f600",
]
MAX_ID = 2**63 - 1
EDGE_CASE_IDS = [-1, 0, 2**32 + 148, MAX_ID, -(2**63)]
EDGE_CASE_TIMESTAMPS = [None, -1, 0, 253_402_300_799, 253_402_300_800, MAX_ID]

_MEASUREMENTS = ",13,2,2.3,19,99,2.3,2,.3,1.6,5,1,2.6,750"
DENSE_LINES = [
    None,
    "   ",
    "\t",
    "," * 13,
    "," * 30_000,
    "2" + _MEASUREMENTS + ",",
    '"2"' + _MEASUREMENTS,
    "2" + _MEASUREMENTS + "\r",
    *(
        label + _MEASUREMENTS
        for label in [
            "0",
            "-0",
            "2.5",
            "4",
            "1e300",
            *EDGE_CASE_THREES,
            *INVALID_NUMBERS,
        ]
    ),
]
SPARSE_LINES = [
    None,
    " ",
    "0",
    " 2.0  ",
    "1 01:.5 013:-5e-1",
    "1 1:0 2:-0",
    "1 +1:1",
    "1 1.0:1",
    "1 0:1",
    "1 14:1",
    "1 2:1 2:1",
    "1 3:1 2:1",
    "1 2:",
    "1 :2",
    "1 2",
    "1 2:1:1",
    "1 2:1e999",
    "1\t2:1",
    "1 2:1\n",
    "1 2:1 # note",
    "1e300 2:1",
    "1 99999999999999999999:1",
    "1" + " 1:1" * 30_000,
]


def _column_overrides(column, values, **shared_overrides):
    return [{column: value, **shared_overrides} for value in values]


def _edge_case_overrides():
    """Return, for each table, the field overrides that turn a valid record into each edge case."""
    numbers = INVALID_NUMBERS + EDGE_CASE_THREES
    edge_case_item_ids = range(-len(EDGE_CASE_STRINGS), 0)
    return {
        "wine_lines": _column_overrides("line", DENSE_LINES),
        "wine_sparse_lines": _column_overrides("line", SPARSE_LINES),
        "census": _column_overrides("work_class", EDGE_CASE_STRINGS)
        + _column_overrides("education_num", numbers)
        + _column_overrides("fnlwgt", INVALID_NUMBERS),
        "autos": [
            *_column_overrides("make", EDGE_CASE_STRINGS),
            *_column_overrides("price", INVALID_NUMBERS),
            *_column_overrides("horsepower", INVALID_NUMBERS),
            *_column_overrides("make", ["never priced", "?", None], price="?"),
        ],
        "passengers": _column_overrides("full_name", EDGE_CASE_STRINGS)
        + _column_overrides("pclass", [*numbers, "7.5"])
        + _column_overrides("sex", EDGE_CASE_STRINGS[-2:]),
        "ride_days": [
            *_column_overrides("season", numbers),
            *_column_overrides("station_id", [None, -1, MAX_ID, MAX_ID]),
            *_column_overrides("cnt", ["900", "950"], station_id=-2),
            {"station_id": -2, "cnt": "2000", "temp": "0.6", "atemp": "0.6"},
        ],
        "movies": _column_overrides("title", EDGE_CASE_STRINGS),
        "artists": _column_overrides("name", EDGE_CASE_STRINGS),
        "ratings": [
            dict.fromkeys(["user_id", "movie_id", "rating", "rated_at"]),
            *_column_overrides("rating", [*numbers, "3::4", ":3", '"3"', "-1"]),
            *_column_overrides("user_id", EDGE_CASE_IDS),
            *_column_overrides("movie_id", [*EDGE_CASE_IDS, *edge_case_item_ids]),
            *_column_overrides("rated_at", EDGE_CASE_TIMESTAMPS, user_id=-7),
        ],
        "plays": [
            dict.fromkeys(["user_id", "artist_id", "weight"]),
            *_column_overrides(
                "weight", [*filter(str.isprintable, numbers), "2147483648", "-5"]
            ),
            *_column_overrides("user_id", EDGE_CASE_IDS),
            *_column_overrides("artist_id", [*EDGE_CASE_IDS, *edge_case_item_ids]),
        ],
        "rec_requests": _column_overrides(
            "service", ["movie", "artist", "movie "], user_id=MAX_ID, num_recs=2**31 - 1
        ),
    }


def _pick_valid_record(table: pa.Table) -> dict:
    def count_missing(record):
        return sum(
            value is None or str(value).strip() in ("", "?")
            for value in record.values()
        )

    return min(table.slice(0, 50).to_pylist(), key=count_missing)


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables to `target_dir` and append edge-case records, using new negative keys in keyed tables."""
    for name, overrides in _edge_case_overrides().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [_pick_valid_record(table) | override for override in overrides]
        if name not in ("ratings", "plays"):
            records = [
                record | {table.column_names[0]: key}
                for record, key in zip(records, count(-1, -1))
            ]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended, target_dir / f"{name}.parquet")
