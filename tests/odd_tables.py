"""Small edge-case input tables with nulls, duplicates, ties, extreme values and boundary values.

All rows are synthetic, including the deliberately malformed CSV lines.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.making import HEADER, Line, write_parquet
from tillstream.sources import schemas

VALID_CSV_LINES = [
    "1,A,mug,2,2024-01-05 09:30:00,1.25,7",
    "1,A,mug,2,2024-01-05 09:30:00,1.25,7",
    '"2"," a ","jar, 9"" tall",-1,2024-01-05 10:00:00,.5,"7"',
    '3,É,"""😀""",+3,2024-03-10 02:30:00,-2.,9223372036854775807',
    r"4,B,back\slash\,2147483647,2024-02-29 23:59:59,10,",
    '"","","","","","",""',
    ",,,,,,",
    "#5,C,starts like a comment,1,2024-01-05 09:00:00,0.001,8",
]

MALFORMED_CSV_LINES = [
    HEADER,
    "1,A,mug,2,2024-01-05 09:30:00,1.25",
    "1,A,mug,2,2024-01-05 09:30:00,1,25,7",
    '1,A,"mug,2,2024-01-05 09:30:00,1.25,7',
    '1,A,9" mug,2,2024-01-05 09:30:00,1.25,7',
    '1,A,"mug"s,2,2024-01-05 09:30:00,1.25,7',
    "1,A,mug,2.5,2024-01-05 09:30:00,1.25,7",
    "1,A,mug, 2,2024-01-05 09:30:00,1.25,7",
    "1,A,mug,2147483648,2024-01-05 09:30:00,1.25,7",
    "1,A,mug,2,2023-02-29 09:30:00,1.25,7",
    "1,A,mug,2,2024-01-05 24:00:00,1.25,7",
    "1,A,mug,2,2024-01-05,1.25,7",
    '1,A,mug,2,2024-01-05 09:30:00,"1,25",7',
    "1,A,mug,2,2024-01-05 09:30:00,1e3,7",
    "1,A,mug,2,2024-01-05 09:30:00,NaN,7",
    "1,A,mug,2,2024-01-05 09:30:00,1.25,٧",
]


def retail_csv_lines() -> list[tuple]:
    files = {
        "clean.csv": [HEADER, *VALID_CSV_LINES],
        "50% a+b=é.csv": [HEADER, *MALFORMED_CSV_LINES, "", *VALID_CSV_LINES],
        "header_only.csv": [HEADER],
        "no_header.csv": VALID_CSV_LINES,
        "blank_header.csv": ["", *VALID_CSV_LINES],
        "wide_numbers.csv": [
            HEADER,
            "1,2,3,2147483648,2024-01-05 09:30:00,1e3,9223372036854775808",
        ],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def retail_lines() -> list[Line]:
    rng = Random(1)
    choice = rng.choice
    # On 10 March, the DST transition skips 02:00-03:00 in some time zones.
    days = [
        datetime(2024, 3, 10) - timedelta(days=days_back)
        for days_back in (0, 1, 2, 6, 7, 13, 14, 34, 35, 36)
    ]
    minutes = [0, 120, 150, 180, 180 + 1e-6, 210 + 2e-6, 1439.99]
    lines = []
    for line_id in rng.sample(range(-200_000, 200_000), 500):
        sale_time = choice(days) + timedelta(minutes=choice(minutes))
        line = Line(
            invoice_no=choice([None, "", "1 ", *map(str, range(25))]),
            stock_code=choice(
                [None, "", "A", "a", "A ", "É", "😀", "Ａ", f"rare{line_id % 40}"]
            ),
            description=choice([None, "", "mug", "Mug", 'jar, 9"', "two\nlines"]),
            quantity=choice(
                [None, 0, -1, -2, *range(1, 7)] * 8 + [60_000, -60_000, 2**31 - 1]
            ),
            invoice_date=choice([sale_time] * 20 + [None]),
            unit_price=choice(
                [0.1, 2.555, 250.0, 500.0] * 4
                + [None, 0.0, -0.0, -1.5, math.nan, math.inf]
            ),
            customer_id=choice([None, -1, 0, 1, 2, 3, 3, 3, 3]),
        )
        line = choice(lines) if lines and rng.random() < 0.1 else line
        arrival_date = (line.invoice_date or sale_time).date() + timedelta(
            days=choice([0, 0, 0, 0, 1, 1, 2, -1])
        )
        lines.append(
            line._replace(
                line_id=line_id, file_date=choice([arrival_date] * 9 + [days[1].date()])
            )
        )
    return lines


def _make_ad_events(rng: Random, count: int) -> list[tuple]:
    """Generate ad events around midnight, spaced so that many fall exactly on or very near a time boundary."""
    choice = rng.choice
    ad_events = []
    for _ in range(count):
        burst_start = datetime(2024, 3, 1) + timedelta(
            minutes=choice([-71, -11, -1, 9, 59, 69])
        )
        event_time = burst_start + timedelta(
            seconds=10 * rng.randrange(15),
            microseconds=choice([0, 0, 0, 0, 1, 1000, -1000]),
        )
        lag = timedelta(
            seconds=choice(
                [0, 1, 1, 1, 10, 10, 10.001, 20, 20.001, -0.0005, -200, 4000]
            )
        )
        event = (
            choice([None, -10, 0, 10, 10, 10, 10, *range(1, 9)]),
            choice([event_time] * 30 + [None]),
            event_time + lag,
        )
        ad_events.append(
            choice(ad_events) if ad_events and rng.random() < 0.1 else event
        )
    return ad_events


def ad_impressions() -> list[tuple]:
    rng = Random(2)
    pages = [None, "", "?", "/a/b", "/a/b?c?d", "/A/b"]
    devices = [None, "phone", "Phone ", "tv"]
    return [
        (*event, rng.choice(pages), rng.choice(devices))
        for event in _make_ad_events(rng, 400)
    ]


def ad_clicks() -> list[tuple]:
    return [
        *_make_ad_events(Random(3), 250),
        (99, datetime(2024, 3, 1), datetime(2024, 3, 1)),
    ]


def events() -> list[tuple]:
    rng = Random(4)
    choice = rng.choice
    event_times = [
        None,
        *(
            datetime(2024, 3, 9, 2, 30) + timedelta(hours=12 * step)
            for step in range(8)
        ),
    ]
    event_types = [None, "view", "view", "click", "click", "View", "purchase"]
    return [
        (
            5 * rng.randrange(-2, 30),
            choice(event_times),
            choice([None, 1, 2, 3]),
            choice(event_types),
        )
        for _ in range(150)
    ]


_TABLES = {
    retail_lines: schemas.RETAIL_LINES,
    retail_csv_lines: schemas.RETAIL_CSV_LINES,
    ad_impressions: schemas.AD_IMPRESSIONS,
    ad_clicks: schemas.AD_CLICKS,
    events: schemas.EVENTS,
}


def write_edge_case_tables(output_dir: Path) -> str:
    for make_rows, schema in _TABLES.items():
        write_parquet(output_dir / f"{make_rows.__name__}.parquet", make_rows(), schema)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for make_rows, schema in _TABLES.items():
        write_parquet(output_dir / f"{make_rows.__name__}.parquet", [], schema)
    return str(output_dir)
