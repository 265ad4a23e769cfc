"""Generate a small snapshot of synthetic edge-case data.

Values are sampled from small sets so that ties, duplicates and nulls are common. Timestamps cluster
around the boundaries that affect job results.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barhouse.queries.snapshot import TABLES
from barhouse.schemas import MEASURES
from tests.building import (
    make_archive,
    make_arrow_table,
    make_timestamp,
    make_day_summary,
    payload,
)

SERIES_NAMES = [
    "coin",
    "COIN",
    " coin ",
    "münze-币",
    'a,b"c\\d/%20+=',
    "",
    "x" * 300,
    "\U0001f4b0",
    "Ａ",
]
# The retention cutoff, a DST gap in New York, the last run, midnights and a daily close deadline.
BOUNDARY_TIMES = [
    "02-29 00:00",
    "03-01 12:00",
    "03-10 02:30",
    "03-11 02:30",
    "03-25 00:00",
    "03-26 01:00",
    "03-31 12:00",
]
TIME_OFFSETS = [
    timedelta(microseconds=n)
    for n in (0, 0, -1, 1, 300e6, 3600e6, 3600e6 + 1, -3600e6, 21600e6, -86400e6)
]
HEADERS = [
    "Timestamp,Open,High,Low,Close,Volume,Weighted_Price",
    "Close,Volume_(BTC),Timestamp,Low,High",
    "Timestamp,Close",
    "Timestamp,Open,Volume",
    "Timestamp,High,Low,Close,Volume",
    "Timestamp,Close,Volume",
    "Timestamp,Volume,Volume_(BTC)",
    "",
    "Close,Turnover,,Turnover",
]
FIELD_VALUES = [
    "1",
    "2.5",
    "-3",
    "0",
    "1e2",
    "1.000000005",
    "",
    "",
    "NaN",
    "None",
    "N/A",
]
MALFORMED_VALUES = [
    "1.",
    " 1",
    "+1",
    '"1"',
    "1e100",
    "9999999999.999999995",
    "1e18",
    "#",
    "Close",
    "1\\",
    "\t",
]


def write_snapshot(folder: Path, seed: int = 0, base: Path | None = None) -> None:
    """Write the edge-case snapshot, including the rows of the ``base`` snapshot if given."""
    generator = _RowGenerator(random.Random(seed))
    for name, columns in TABLES.items():
        rows = getattr(generator, name)() + (
            pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        )
        generator.random.shuffle(rows)
        pq.write_table(make_arrow_table(columns, rows), folder / f"{name}.parquet")


def write_empty_snapshot(folder: Path) -> None:
    for name, columns in TABLES.items():
        pq.write_table(make_arrow_table(columns, []), folder / f"{name}.parquet")


class _RowGenerator:
    def __init__(self, source: random.Random):
        self.random = source
        self.pick = source.choice

    def time(self) -> datetime:
        return make_timestamp(self.pick(BOUNDARY_TIMES)) + self.pick(TIME_OFFSETS)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 6)

    def bar(self, series: str) -> dict:
        measures = {
            name: self.pick([None, 0, -1, 10, 10, 10, 10, 10, 10, 10.5, 900])
            for name in MEASURES
        }
        if series not in SERIES_NAMES[-3:] and measures["close"] is None:
            measures["close"] = 10
        return {
            "series": series,
            "ts": self.pick([self.time()] * 15 + [None]),
            **measures,
        }

    def bronze_bars(self) -> list[dict]:
        rows = [
            self.bar(self.pick(SERIES_NAMES[:1] * 4 + SERIES_NAMES)) for _ in range(400)
        ]
        rows += [
            {**self.bar("ancient"), "ts": datetime(year, 1, 1, 0, 30)}
            for year in (1900, 1969)
        ]
        delays = [timedelta(hours=hours) for hours in (0, 0, 1, 25, -1, 200)]
        return self.with_repeats(
            [
                {
                    **row,
                    "loaded_at": max(row["ts"] or self.time(), make_timestamp("02-01"))
                    + self.pick(delays),
                }
                for row in rows
            ]
        )

    def reload_bars(self) -> list[dict]:
        return self.with_repeats(
            [
                {
                    "batch_id": self.random.randrange(-3, 12),
                    **self.bar(self.pick([*SERIES_NAMES[:3], "new"])),
                }
                for _ in range(80)
            ]
        )

    def summary(self, series: str, trade_date: date | None) -> dict:
        null_overrides = dict.fromkeys(
            self.pick([[]] * 8 + [["daily_high"], ["total_volume"]])
        )
        return make_day_summary(
            series,
            trade_date,
            self.pick([None, 0, -4, 1234.5] + [8, 8, 16, 24, 32] * 4),
            self.pick([0, 0.25, 1]),
            **null_overrides,
        )

    def silver_days(self) -> list[dict]:
        dates = [date(2023, 12, 20) + timedelta(offset) for offset in range(97)]
        rows = [
            self.summary(name, d)
            for name in SERIES_NAMES[:5]
            for d in self.random.sample(dates, 85)
        ]
        rows += [
            {**row, "series": clone_name}
            for row in rows
            if row["series"] == SERIES_NAMES[0]
            for clone_name in SERIES_NAMES[-2:]
        ]
        rows += [make_day_summary("flat", d, 5) for d in dates] + [
            make_day_summary("blank", d, None) for d in dates[:9]
        ]
        return [*rows, make_day_summary("single", dates[-1], 3)]

    def day_restatements(self) -> list[dict]:
        dates = [
            None,
            date(2019, 5, 5),
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2024, 2, 29),
            date(2024, 3, 30),
        ]
        return self.with_repeats(
            [
                {
                    "revision_id": n,
                    **self.summary(
                        self.pick([*SERIES_NAMES[:3], "new"]), self.pick(dates)
                    ),
                }
                for n in range(30)
            ]
        )

    def archive_lines(self) -> list[dict]:
        rows = make_archive("header only", HEADERS[:1])
        for name, header in zip(SERIES_NAMES, HEADERS, strict=True):
            rows += make_archive(
                name,
                [header, *(self.line(header) for _ in range(40))],
                step=self.pick([1, 7, 30_000]),
            )
        return rows

    def line(self, header: str) -> str:
        epoch = f"{self.time().replace(tzinfo=UTC).timestamp():.6f}"
        timestamps = [epoch] * 12 + ["", "NaN", "1709251200000", "-1"]
        fields = [
            self.pick(
                timestamps
                if name == "Timestamp"
                else FIELD_VALUES * 20 + MALFORMED_VALUES
            )
            for name in header.split(",")
        ]
        return self.pick(
            [",".join(fields)] * 15
            + [",".join(fields) + ",", ",".join(fields[:2]), "", header]
        )

    def quote_payloads(self) -> list[dict]:
        return self.replies(self.quote_body, 120)

    def quote_body(self) -> str:
        quotes = {}
        for name in self.random.sample(SERIES_NAMES, self.pick([1, 1, 3])):
            quotes[name] = {
                key: self.pick([8, 16, 0, 1e-7] * 5 + [None, "8", 1e20])
                for key in ("usd_24h_high", "usd_24h_low", "usd_24h_vol")
            }
            quotes[name][self.pick(["usd"] * 9 + ["USD"])] = self.pick(
                [8, 16.5, 0, -2, None if name in SERIES_NAMES[-2:] else 1]
            )
        return json.dumps(
            quotes, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )

    def roster_payloads(self) -> list[dict]:
        return self.replies(self.roster_body, 60)

    def roster_body(self) -> str:
        people = [
            {
                "name": self.pick([*SERIES_NAMES, None, 5]),
                "craft": self.pick([*SERIES_NAMES[:3], ["x"]]),
            }
            for _ in range(self.pick([0, 1, 4]))
        ]
        invalid_entries = self.pick([[], [], [None, 7, '{"name": "quoted"}', {}]])
        reported_count = self.pick(
            [len(people)] * 6 + [-1, 2**31, 1.0, "1", None, True]
        )
        return json.dumps(
            {
                "number": reported_count,
                "people": self.pick([people + invalid_entries] * 6 + [None, {}, "[]"]),
            }
        )

    def replies(self, make_body, count: int) -> list[dict]:
        rows = []
        for payload_id in range(count):
            body = make_body()
            fuzzed_body = self.pick(
                [body] * 20
                + [
                    None,
                    "",
                    "{}",
                    "[]",
                    "null",
                    body[:-1],
                    body + "x",
                    '{"error": "down"}',
                ]
            )
            rows.append(
                payload(
                    payload_id,
                    self.time(),
                    fuzzed_body,
                    self.pick([200] * 12 + [399, 400, None]),
                )
            )
        return self.with_repeats(rows)
