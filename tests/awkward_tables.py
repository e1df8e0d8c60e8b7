"""Small versions of the telecom tables, filled mostly with edge-case values.

All rows are synthetic, and the malformed CSV lines are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    "a",
    "A",
    "a ",
    "",
    "null",
    "NaN",
    "x, y",
    "it's",
    "é",
    "é",
    "～",
    "\U0001f600",
]
TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 59),
    datetime(2025, 2, 1),
    datetime(2025, 3, 30, 2, 30),
]

VALUES_BY_TYPE = {
    "string": TEXTS,
    "int16": [0, 1, 7],
    "int32": [0, -3, 9, 100, 2**31 - 1],
    "int64": [0, 5, 2**53, 2**53 + 1, 2**53 + 2],
    "double": [
        0.0,
        0.1,
        -7.25,
        9999.9,
        1e-9,
        31.5,
        44.0,
        52.75,
        60.0,
        75.5,
        81.25,
        93.0,
    ]
    * 3
    + [NAN],
    "float": [0.5, 16.5, 40.0, NAN],
    "bool": [True, False],
    "decimal128(10, 2)": [Decimal("0.10"), Decimal("99999999.99")],
    "date32[day]": [date(2025, 1, 1), date(2025, 6, 30)],
    "timestamp[us]": TIMESTAMPS,
}
VALUES_BY_NAME = {
    "phone_number": ["999-000-000100"] * 20
    + [f"999-111-{line:06d}" for line in range(40)]
    + ["", " 999-111-000001"],
    "churn": ["no", "no", "yes", "yes", "Yes"],
    "accepted": [1, 1, 0, 10],
    "currency": ["XTS"],
    "legacy_rating": [None],
    "addons": [[], ["a", "b"], ["b", "a"], [None]],
    "handset": [
        {"maker": None, "age_months": None},
        {"maker": "m", "age_months": None},
        {"maker": "m", "age_months": 3},
    ],
    "model_name": [
        "Logistic Regression",
        "Random Forest",
        "random forest",
        "～",
        "\U0001f600",
    ],
    "case_id": list(range(40)),
    "label": [0.0, 0.0, 0.0, 1.0, 1.0, 2.0, NAN],
    "prediction": [0.0, 0.0, 1.0, 1.0, 0.5, NAN],
}
NON_NULL_COLUMNS = {
    "record_id",
    "sent_at",
    "score_id",
    "case_id",
    "model_name",
    "scored_at",
    "offer_id",
    "l_orderkey",
}

VALID_CSV_LINE = "999-111-000001,a,1,2,b,c,no,1.5,NaN,0,3,-4e2,d,5,yes"
EDGE_CASE_CSV_LINES = [
    VALID_CSV_LINE,
    VALID_CSV_LINE,
    "",
    "   ",
    "," * 14,
    VALID_CSV_LINE + ",",
    "999-111-000002",
    ",".join(f'"{field}"' for field in VALID_CSV_LINE.split(",")),
    VALID_CSV_LINE.replace(",b,", ',"say ""b"", twice",'),
    VALID_CSV_LINE.replace(",b,", ',"""",'),
    VALID_CSV_LINE.replace(",b,", ',"",'),
    VALID_CSV_LINE.replace(",b,", ',"open,'),
    VALID_CSV_LINE.replace(",b,", ',stray"quote,'),
    VALID_CSV_LINE.replace(",b,", ',"b" ,'),
    VALID_CSV_LINE.replace(",b,", ',"' + 'long ""text"", ' * 2000 + '",'),
    VALID_CSV_LINE.replace(",a,1,", ",a,+007,"),
    VALID_CSV_LINE.replace(",a,1,", ",a,2147483648,"),
    VALID_CSV_LINE.replace(",0,3,", ",0,9223372036854775808,"),
    VALID_CSV_LINE.replace(",2,b,", ", 2,b,"),
    VALID_CSV_LINE.replace(",5,yes", ",٥,yes"),
    VALID_CSV_LINE.replace("1.5", "1.5d"),
    VALID_CSV_LINE.replace("NaN", "Infinity"),
]

SCORECARD_TERMS = [
    ("two intercepts", None, None, 0.75),
    ("two intercepts", None, "a", -0.5),
    ("numbers", "night_minutes", None, 0.0),
    ("numbers", "day_minutes", "ignored", -0.25),
    ("it's text", "market", "", 1.0),
    ("it's text", "market", "it's", -2.0),
    ("it's text", "tariff", None, 4.0),
    ("no predictors", "churn", "yes", 1.0),
    ("no predictors", "Day_Minutes", None, 1.0),
]


def write_edge_case_tables(output_dir: Path, like: str) -> str:
    """Write an edge-case version of every job input table, using the schemas of the tables in directory ``like``."""
    rng = random.Random(7)

    def read_schema(table: str) -> pa.Schema:
        return pq.read_schema(f"{like}/{table}.parquet").remove_metadata()

    def generate_value(field: pa.Field):
        if field.name not in NON_NULL_COLUMNS and rng.random() < 0.04:
            return None
        return rng.choice(
            VALUES_BY_NAME.get(field.name) or VALUES_BY_TYPE[str(field.type)]
        )

    def generate_rows(
        table: str, count: int, id_column: str | None = None
    ) -> list[dict]:
        fields = read_schema(table)
        rows = [
            {field.name: generate_value(field) for field in fields}
            for _ in range(count)
        ]
        return (
            [{**row, id_column: row_id} for row_id, row in enumerate(rows)]
            if id_column
            else rows
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rows[:5] + rows[:1] * (len(rows) // 2),
            len(rows) + 5 + len(rows) // 2,
        )

    feed = generate_rows("subscriber_feed", 150, "record_id")
    for record, delay in zip(
        feed, [timedelta(hours=24), timedelta(hours=24, microseconds=1)]
    ):
        record.update(
            observed_at=TIMESTAMPS[0],
            sent_at=TIMESTAMPS[0] + delay,
            market="only in the feed",
        )
    header = ",".join(read_schema("subscribers").names)
    csv_lines = [
        _to_csv_line(row) for row in add_duplicates(generate_rows("subscribers", 60))
    ] + ["", "  ", ",,,", ",,,,,,,NaN", "999"]
    unlabelled_case = {
        **generate_rows("scored_cases", 1)[0],
        "score_id": -1,
        "model_name": "never labelled",
        "label": None,
    }

    tables = {
        "subscribers": add_duplicates(generate_rows("subscribers", 120))
        + [{}, {}, {"day_minutes": NAN}, {"phone_number": "999"}],
        "subscriber_feed": add_duplicates(feed),
        "scored_cases": [
            *generate_rows("scored_cases", 400, "score_id"),
            unlabelled_case,
        ],
        "retention_offers": add_duplicates(
            generate_rows("retention_offers", 100, "offer_id")
        ),
        "usage_history": add_duplicates(generate_rows("usage_history", 12)) + [{}],
        "lineitem": add_duplicates(generate_rows("lineitem", 40)),
        "extract_lines": _to_line_records(
            {
                "big.csv": [header, *csv_lines],
                "_é 100%+*.csv": [header, *csv_lines[:9]],
                "bare.csv": [header],
            }
        ),
        "upload_lines": _to_line_records(
            {
                "edited.csv": [header, *EDGE_CASE_CSV_LINES, header],
                "flags.csv": [
                    header,
                    VALID_CSV_LINE.replace(",no,", ",TRUE,"),
                    VALID_CSV_LINE.replace(",no,", ",False,"),
                ],
                "bare.csv": [header],
            }
        ),
        "scorecards": [
            dict(zip(read_schema("scorecards").names, (term_id, *values)))
            for term_id, values in enumerate(SCORECARD_TERMS)
        ],
    }
    for table, records in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, read_schema(table)),
            output_dir / f"{table}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def _to_csv_line(row: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return f'"{value}"' if "," in value or not value else value
        return "" if value is None else repr(value).replace("nan", "NaN")

    return ",".join(map(format_field, row.values())).rstrip(",")


def _to_line_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in reversed(list(enumerate(lines)))
    ]
