"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from almanac.schema import CLEAN_SCHEMA, RAW_SCHEMA

FETCHED = dt.datetime(2024, 1, 8, 6, 0, 0)


def raw_frame(spark, rows, location=1, batch=10, fetched=FETCHED):
    """rows: (time, max, min, sum, prob) text tuples of one fetch."""
    data = [(location, batch, fetched, t, mx, mn, s, p) for (t, mx, mn, s, p) in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def clean_frame(spark, rows, location=1):
    """rows: (date, max, min, prob, total, range, category)."""
    data = [(location, dt.date.fromisoformat(d) if isinstance(d, str) else d, *rest) for (d, *rest) in rows]
    return spark.createDataFrame(data, CLEAN_SCHEMA)


# One location's cleaning example: raw text in, expected clean values out.
CLEANING_INPUT = [
    ("2024-01-01", "80", "60", "0", "59"),
    ("2024-01-02", "95", "70", "0.5", "60"),
    ("2024-01-03", "32", "20", None, None),
    ("2024-01-04", "79.996", "50", "0.125", "10"),
    ("2024-01-05", "n/a", "40", "1.015", "0"),
    ("2024-01-06", "32.01", None, "0.1", "20"),
    ("2024-01-07", "50", "NaN", "0", "0"),
]
CLEANING_EXPECTED = {
    "2024-01-01": (80.0, 60.0, 59.0, 0.0, 20.0, "Hot"),
    "2024-01-02": (95.0, 70.0, 60.0, 0.5, 25.0, "Rainy"),
    "2024-01-03": (32.0, 20.0, 0.0, 0.0, 12.0, "Freezing"),
    "2024-01-04": (80.0, 50.0, 10.0, 0.12, 30.0, "Hot"),
    "2024-01-05": (65.0, 40.0, 0.0, 1.01, 25.0, "Mild"),
    "2024-01-06": (32.01, 50.0, 20.0, 0.1, -17.99, "Mild"),
    "2024-01-07": (50.0, 50.0, 0.0, 0.0, 0.0, "Mild"),
}

# One location's stored days for KPI and advice checks; March 4 is missing on purpose.
ADVICE_DAYS = [
    ("2024-03-01", 70.0, 50.0, 0.0, 0.0, "Mild"),
    ("2024-03-02", 85.0, 60.0, 19.0, 0.1, "Hot"),
    ("2024-03-03", 88.0, 65.0, 20.0, 0.0, "Hot"),
    ("2024-03-05", 90.0, 70.0, 50.0, 0.11, "Hot"),
    ("2024-03-06", 93.0, 72.0, 19.0, 0.0, "Hot"),
    ("2024-03-07", 44.0, 32.0, 50.0, 0.29, "Mild"),
    ("2024-03-08", 30.0, 20.0, 60.0, 0.5, "Rainy"),
    ("2024-03-09", 50.0, 31.99, 2.5, 0.0, "Mild"),
    ("2024-03-10", 65.0, 45.0, 0.0, 0.0, "Mild"),
    ("2024-03-11", 32.0, 10.0, 40.0, 0.0, "Freezing"),
]
ADVICE_SCORES = {"2024-03-01": 100, "2024-03-02": 99, "2024-03-03": 88, "2024-03-05": 70, "2024-03-06": 69,
                 "2024-03-07": 40, "2024-03-08": 34, "2024-03-09": 98, "2024-03-10": 100, "2024-03-11": 46}


def advice_frame(spark, location=1):
    rows = [(d, mx, mn, p, t, round(mx - mn, 2), c) for (d, mx, mn, p, t, c) in ADVICE_DAYS]
    return clean_frame(spark, rows, location)
