"""Generate a small dataset covering the edge cases permitted in the input.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from short lists
so that duplicates, conflicts, gaps and relistings are frequent.
"""

from __future__ import annotations

import csv
import datetime
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from listpanel import schemas
from tests.building import make_arrow_table, parse_date


def _parse_dates(date_strings: str) -> list[datetime.date]:
    return [parse_date(text) for text in date_strings.split()]


RUNS = _parse_dates(
    "2023-08-31 2023-09-30 2023-10-13 2023-11-04 2023-12-31 2024-01-30 2024-03-09"
)
PLACEHOLDER_RUN = parse_date("2023-11-30")
DAY_WITHOUT_ENTITIES = parse_date("2024-02-15")
REPORT_DATES = _parse_dates(
    "2021-01-31 2021-02-28 2021-04-15 2021-04-30 2022-02-28 2022-06-15 2023-05-31"
)
EDITED_DATES = _parse_dates("2020-03-02 2021-03-31 2022-06-16 2023-09-30 2031-01-01")

_NULL_LIKE_VALUES = [None, "", "NA", "-0- ", "  ", " N/A"]
_NAMES = [
    "ACME TRADING, LTD.",
    "Acme  Trading Ltd",
    "ACME TRADNG LTD",
    "ÁCME TRADING LT",
    "𠮷 ONE",
    'THE "TWO" COMPANY',
    "ЖУК И СЫН ТОРГ",
    "ЖУК СЫН ТОРГ",
    "...",
    *(
        f"{word} {word[::-1]}"
        for word in "BRAVO DELTA HOTEL INDIA OSCAR ROMEO TANGO".split()
    ),
]
_VALUES_BY_COLUMN = {
    "sdn_name": [*_NAMES, "null", "-0- "],
    "sdn_type": [
        "vessel",
        "vessel",
        "individual",
        "organisation",
        "Vessel",
        *_NULL_LIKE_VALUES[:4],
    ],
    "program": [
        "A",
        "A] [B",
        "B ] [ A] [A",
        "C] [] [NA] [b",
        "A] [B] [C",
        "-0- ] [D",
        *_NULL_LIKE_VALUES[:4],
    ],
    "grt": ["1,200", " 9 00", "1234567890", "12t", "7\n", "١٢", None],
    "vess_flag": ["Arcadia", "Borduria", "arcadia", *_NULL_LIKE_VALUES[:4]],
    "remarks": [
        "DOB 04 Mar 1971; ;  POB  Town ; dob x; Passport; Tax ID 7 (Arcadia)..",
        "Website a.example.\n",
        "Linked To: N/A; Linked To: ?; Linked To: nobody; Linked To: Acme",
        *(
            f"Linked To: {name.title()}; Linked To: {_NAMES[-n]}."
            for n, name in enumerate(_NAMES)
        ),
        *_NULL_LIKE_VALUES,
    ],
    "address": [
        "1 Main St",
        "1, MAIN st.",
        'c\\o "X"\nUnit\t2',
        "#",
        *"abcdefghijklmnop",
        *_NULL_LIKE_VALUES,
    ],
    "locality": ["Town", "TOWN", None, "-0- "],
    "country": [
        *["Russia", "Arcadia"] * 2,
        *"arcadia| Arcadia|Ëlbonia|Dovia, North|West Bank|Region: Gaza|Region: North".split(
            "|"
        ),
        *["West Bank and Gaza", "undetermined", "Undetermined", *_NULL_LIKE_VALUES[:5]],
    ],
    "alt_name": [*_NAMES, *_NULL_LIKE_VALUES],
    "alt_remarks": ["weak", "Weak", None],
    "remarks_cont": [" Trading Ltd; Hull Number 5.", "; a", "; b", *_NULL_LIKE_VALUES],
}


def write_edge_case_dataset(output_dir: Path, seed: int) -> None:
    """Write all seven input tables as Parquet files."""
    rng = random.Random(seed)
    pool = _generate_record_pool(rng)
    tables = {
        f"feed_{feed.name}": (
            (*feed.columns, *schemas.ARRIVAL_COLUMNS),
            _generate_feed_rows(rng, feed, pool[feed]),
        )
        for feed in schemas.FEEDS
    }
    tables["prior_history"] = schemas.HISTORY_COLUMNS, _generate_history_rows(rng, pool)
    tables["feed_records"] = schemas.RECORD_COLUMNS, _generate_text_records(rng, pool)
    tables["country_years"] = schemas.INDICATOR_COLUMNS, _generate_indicator_rows(rng)
    for name, (columns, rows) in tables.items():
        pq.write_table(make_arrow_table(columns, rows), output_dir / f"{name}.parquet")


def _generate_record_pool(rng: random.Random) -> dict[schemas.Feed, list[dict]]:
    """Generate the records that runs sample from. Entity 1 has many records; some are orphans."""

    def make_record(feed: schemas.Feed, ent_num: int | None) -> dict:
        row = {
            name: rng.choice(_VALUES_BY_COLUMN.get(name, [None, "-0- "]))
            for name in feed.text_columns
        }
        row[feed.key] = rng.choice([None, *range(40)])
        default_list = "NSDN" if ent_num and ent_num % 5 == 0 else "SDN"
        return {
            **row,
            "ent_num": ent_num,
            "program_cat": rng.choice([default_list] * 6 + ["NSDN"]),
        }

    counts_by_feed = dict(
        zip(schemas.FEEDS, ([0, 1, 1, 1, 2, 3], [0, 1, 2, 4], [0, 1, 2], [0, 0, 1, 2]))
    )
    return {
        feed: [
            make_record(feed, ent_num)
            for ent_num in [None, 1, 1, *range(1, 36), 2**58 + 1]
            for _ in range(
                rng.choice(counts) if ent_num not in (None, 1) else counts[-1] - 1
            )
        ]
        for feed, counts in counts_by_feed.items()
    }


def _generate_feed_rows(
    rng: random.Random, feed: schemas.Feed, pool: list[dict]
) -> list[dict]:
    rows = []
    for run_date in [*RUNS, PLACEHOLDER_RUN, DAY_WITHOUT_ENTITIES]:
        placeholders = [
            {"program_cat": "SDN"},
            {"program_cat": rng.choice(schemas.LISTS)},
        ]
        records = [row for row in pool for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))]
        if feed is schemas.ENTITIES and run_date not in RUNS:
            records = []
            placeholders = placeholders if run_date == PLACEHOLDER_RUN else []
        for row in records + placeholders:
            hours = rng.choice([0, 0, 0, 7, 24, 24, 900])
            delay = datetime.timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))
            landed_at = datetime.datetime.combine(run_date, datetime.time(17)) + delay
            rows.append({**row, "run_date": run_date, "landed_at": landed_at})
    rng.shuffle(rows)
    return rows


def _generate_history_rows(
    rng: random.Random, pool: dict[schemas.Feed, list[dict]]
) -> list[dict]:
    rows = []
    for entity in pool[schemas.ENTITIES] * 4:
        if entity["ent_num"] is None or entity["ent_num"] % 7 == 0:
            continue
        payload = {}
        for feed in schemas.FEEDS[1:]:
            child_rows = [
                row for row in pool[feed] if row["ent_num"] == entity["ent_num"]
            ]
            payload.update(rng.choice(child_rows or [{}]))
        payload.update(entity)
        if rng.random() < 0.8:
            payload = {
                name: value
                for name, value in payload.items()
                if value not in ("", "NA")
            }
        if payload.get("country") is None:
            payload["country"] = "Russia"
        removal_dates = (
            REPORT_DATES[:3]
            if entity["ent_num"] % 3 == 0
            else [None] * 20 + REPORT_DATES + EDITED_DATES
        )
        add_date = REPORT_DATES[entity["ent_num"] % len(REPORT_DATES)]
        for _ in range(rng.choice([1, 1, 2])):
            dates = {
                "rep_date": rng.choice(REPORT_DATES * 4 + RUNS[:2]),
                "removal_date": rng.choice(removal_dates),
                "add_date": rng.choice([add_date] * 60 + REPORT_DATES + EDITED_DATES),
            }
            rows.append({**payload, **dates})
    return rows


def _generate_text_records(
    rng: random.Random, pool: dict[schemas.Feed, list[dict]]
) -> list[dict]:
    malformed = [
        "x7,1",
        "7,1x",
        '7,"1\n"',
        "1234567890123456789,1",
        "," * 12,
        "<p>error, sorry</p>",
    ]
    tolerated = ["", "\x1a", "x7", "x7,NA", '" 7 ", 8 ', '"NULL","9"']
    extra_records_by_run = {
        "2023-10-01": tolerated,
        "2023-10-02": malformed,
        "2023-10-31": tolerated,
    }
    rows = [
        (parse_date("2023-10-03"), "notes.txt", "a,b"),
        (parse_date("2023-11-01"), "sdn.csv", "1,A"),
    ]
    for run_date, extra_records in extra_records_by_run.items():
        for file in schemas.FILES:
            records = [
                _format_csv_record([row.get(name) for name in file.feed.columns], rng)
                for row in pool[file.feed]
                if row["program_cat"] == file.program_cat and rng.random() < 0.8
            ]
            rows += [
                (parse_date(run_date), file.name, text)
                for text in records + records[:1] + extra_records
            ]
    return [dict(zip(schemas.RECORD_COLUMNS, (n, *row))) for n, row in enumerate(rows)]


def _format_csv_record(fields: list, rng: random.Random) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n").rstrip(",")


def _generate_indicator_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "country": country,
            "data_year": year,
            "world_region": rng.choice(["East", "West", None]),
            "population": rng.choice([None, 0, 3_000_000]),
            "gdp": rng.choice([None, -1.0, 2.5e9]),
        }
        for country in [
            "Russia",
            "Arcadia",
            "ARCADIA",
            "Dovia North",
            "West Bank and Gaza",
            "?",
        ]
        for year in rng.sample(range(2019, 2025), 3)
    ]
