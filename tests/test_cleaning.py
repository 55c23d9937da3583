"""Tests for type casting, timestamp repair, deduplication and rejection. The dirty values are synthetic."""

from datetime import datetime

import pytest
from flowguard.operators import audits
from flowguard.queries.cleaning import clock_repair_report
from tests.support import rows, make_staged_df

MEASURE_PARSE_CASES = {
    "12": 12.0,
    " -1.5 ": -1.5,
    "+.5": 0.5,
    "5.": 5.0,
    "7601E+0": 7601.0,
    "1e-999": 0.0,
    **dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "-inf",
            "1e999",
            "9" * 400,
            "12d",
            "1f",
            "0x1p3",
            "1,024",
            "\t7",
            "7\n",
        ]
    ),
    **dict.fromkeys(["１２", "1 2", "1e", ".", "-", "--1", "1.2.3", "", "  ", None]),
}
PORT_PARSE_CASES = {
    " 80 ": 80,
    "+080": 80,
    "-2147483648": -(2**31),
    **dict.fromkeys(
        ["2147483648", "80.0", "8e1", "\t80", "80\n", "٨٠", "n/a", "", None]
    ),
}
TIMESTAMP_PARSE_CASES = {
    "7/3/2024 1:05": datetime(2024, 3, 7, 1, 5),
    " 04/03/2024 09:15:07 ": datetime(2024, 3, 4, 9, 15, 7),
    "29/2/2024 23:5:7": datetime(2024, 2, 29, 23, 5, 7),
    **dict.fromkeys(
        [
            "29/2/2023 1:05",
            "3/14/2024 1:05",
            "1/1/2024 24:00",
            "1/1/2024 1:60",
            "1/1/2024 1:05:60",
        ]
    ),
    **dict.fromkeys(
        [
            "1/1/24 1:05",
            "1/1/0000 1:05",
            "1/1/2024  1:05",
            "1/1/2024",
            "2024-03-07 01:05:00",
            "",
            None,
        ]
    ),
}


def test_cast_outcomes_account_for_every_value(spark):
    staged_df = make_staged_df(
        spark,
        *(
            {"idle_min": text}
            for text in ["3", "2.5", " ", None, " -infinity", "1e999", "x"]
        )
    )
    outcomes = {
        name: tuple(counts)
        for name, *counts in audits.count_cast_outcomes(staged_df).collect()
    }
    assert outcomes.pop("idle_min") == (2, 2, 1, 2)
    assert set(outcomes.values()) == {(0, 7, 0, 0)}
    assert {
        row[1:] for row in rows(audits.count_cast_outcomes(staged_df.limit(0)))
    } == {(0, 0, 0, 0)}


def test_clock_repair_report_is_sorted_by_source_day(spark, tiny):
    days = [
        row.source_day
        for row in clock_repair_report(spark, tiny).collect()
        if row.source_day
    ]
    assert len(days) > 5 and days == sorted(days)
