"""Synthetic test tables, including deliberately malformed strings.

Values are drawn from small sets of boundary values for the library's rules, so ties, duplicates, nulls
and edge cases occur in every combination.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchperf.schemas import TABLES

RUN_TIME = datetime(2024, 2, 10, 20, 0, 0)
DUE_DATE = date(2024, 2, 8)
CUTOFF = datetime(2024, 2, 10, 18, 30, 0)
TOKYO_MIDNIGHT = datetime(2024, 2, 9, 15, 0, 0, tzinfo=timezone.utc)

# 02:30 in Tokyo, a local time that falls in New York's DST gap on that date.
DST_GAP_TIME = datetime(2023, 3, 11, 17, 30, 0, 999_999, tzinfo=timezone.utc)

QUERIES = [
    "tea",
    "Tea",
    "ｔｅａ",
    "tea ",
    "green\u3000tea",
    "green  tea\ttea",
    "",
    "a|b",
    "a",
    "caf\u00e9",
    "cafe\u0301",
    "ΟΔΟΣ",
    "οδος",
    "İz ¨x",
    "i\u0307z\u0085x",
    "ｶﾞ\u2028x\x1fy",
    "ガ x\x1fy",
    "🍵",
    "\uffee",
    None,
]
PAGES = [
    "https://s.example/",
    "https://s.example/a/1",
    "https://s.example/A/2",
    "https://s.example",
    "b|c",
    "c",
    "",
]
RAW_URLS = [
    *PAGES,
    "https://s.example/a/1?x=1",
    "https://s.example/a/1#top?x",
    "HTTPS://s.example/a/1",
    "?",
    "#",
    None,
    " \x00\thttps://s.exa\nmple/a/1\r",
    "https://s.example/a/1;",
    "https://s.example/a/1;;",
    "https://s.example/a;b/1;",
    "https://s.example;",
    "//s.example/a;",
    "ftp://s.example/a;",
    "Git+SSH://S.example/é",
    "1A://x",
    "http://[bad/x",
    "http://bad]/[x",
    "http://[::1]/x?]",
    "x//[bad",
    "HT\tTP://[bad",
    "https://s.example/\u2028/a;",
    "https://s.example/🍵",
]
RESPONSE_BODIES = [
    "{}",
    " {\n} ",
    '{"rows": []}',
    '{"rows": null}',
    '{"rows": [null, {}]}',
    '{"Rows": 3, "other": {"rows": 1}}',
    '{"rows": [{"keys": ["q", "u"], "clicks": 1, "impressions": 7, "position": 2}]}',
    '{"\\u0072ows": [{"keys": [1, null, {"a": []}], "clicks": null, "impressions": 3, "position": 1e1, "ctr": "x"}]}',
    '{"rows": [{"keys": []}, {"keys": null, "clicks": 4}]}',
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "3",
    '"{}"',
    "<html></html>",
    '{"rows": [',
    "{} x",
    "{}}",
    "{},{}",
    "{}]}",
    "{} {}",
    "{'rows': []}",
    '{"rows": {}}',
    '{"rows": ""}',
    '{"rows": "x"}',
    '{"rows": [3]}',
    '{"rows": [[]]}',
    '{"rows": [""]}',
    '{"rows": [{"keys": "q"}]}',
    '{"rows": [{"keys": {}}]}',
    '{"rows": [{"clicks": "1"}]}',
    '{"rows": [{"clicks": 1.5}]}',
    '{"rows": [{"clicks": ""}]}',
    '{"rows": [{}, {"impressions": true}]}',
    '{"rows": [{"position": "1.5"}]}',
    '{"rows": [{"position": "NaN"}]}',
]
ERROR_BODIES = [
    '{"error": {"code": 429, "message": "too \\"many\\"\\n\\u00e9"}}',
    '{"error": {"message": "denied"}}',
    None,
    '{"error": {"message": 7}}',
    '{"error": {"Message": "x"}}',
    '{"error": "x"}',
    '{"error": {"message": "cut"}',
    '{"error": {"message": "x"}} y',
    "<html></html>",
]
BAD_REQUESTS = [
    "",
    "[]",
    '{"startDate": "2024-02-0',
    '{"startDate": "2024-02-30", "startRow": 0, "rowLimit": 5}',
    '{"startDate": "2024-2-3", "startRow": 0, "rowLimit": 5}',
    '{"startDate": "2024-02-03", "rowLimit": 5}',
    '{"startDate": "2024-02-03", "startRow": "0", "rowLimit": 5}',
    '{"startDate": 20240203, "startRow": 0, "rowLimit": 5}',
    '{"startDate": "2024-02-03", "startRow": 0, "rowLimit": 5.5}',
]
RAW_DATE_STRINGS = [
    None,
    "",
    "2024-02-01",
    "2024-2-6",
    "2024-02-08",
    "0001-1-1",
    "9999-12-31",
    "1582-10-10",
    "0000-01-01",
    "2023-02-29",
    "2024-13-01",
    "2024-02-08\n",
    " 2024-02-08",
    "2024-02-08T00",
    "２０２４-02-08",
    "2024-02",
    "20240208",
    "2024-002-08",
]

_NON_NULLABLE_COLUMNS = {
    "sites": set(TABLES["sites"].names) - {"start_date"},
    "landed_pages": set(TABLES["landed_pages"].names) - {"response"},
    "api_calls": {"call_id", "site_id", "called_at", "request"},
    "search_raw": {"row_no", "site_id", "data_date"},
    "search_fact": {"site_id"},
    "search_fact_v2": {"site_id", "data_date"},
    "progress_log": {"site_id"},
    "progress_v2": {"site_id", "data_date", "record_position"},
    "error_log": {"error_id", "site_id", "occurred_at", "error_message"},
    "run_requests": {"run_id", "site_id", "requested_at"},
    "source_replies": {"reply_id", "site_id", "data_date", "start_row", "attempt"},
}


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in schema column order."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def write_snapshot(output_dir: Path, **tables: list[tuple]) -> str:
    """Write a Parquet snapshot. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def site(
    site_id=1, batch_size=2, limit=200, initial_run=False, days=3, start_date=None
) -> tuple:
    return (
        site_id,
        f"https://site{site_id}.example/",
        start_date,
        batch_size,
        limit,
        initial_run,
        days,
        days,
    )


def record(
    query="tea", url="https://s.example/", clicks=1, impressions=10, position=2.0
) -> dict:
    return {
        "keys": [query, url],
        "clicks": clicks,
        "impressions": impressions,
        "position": position,
    }


def page(
    page_id, records, start_row=0, row_limit=2, day=DUE_DATE, site_id=1, landed_second=0
) -> tuple:
    landed_at = TOKYO_MIDNIGHT + timedelta(seconds=landed_second)
    return page_id, site_id, day, start_row, row_limit, landed_at, {"rows": records}


def call(call_id, status=200, second=0) -> tuple:
    return call_id, 1, TOKYO_MIDNIGHT + timedelta(seconds=second), "{}", status, None


def make_fact(
    query="tea",
    url="https://s.example/",
    day=DUE_DATE,
    site_id=1,
    clicks=1,
    impressions=10,
    position=2.0,
) -> tuple:
    return site_id, day, url, query, impressions, clicks, position, CUTOFF


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a small set of schema-valid edge-case rows for every snapshot table."""
    generator = _TestDataGenerator(seed)
    facts = generator.facts()
    return {
        "sites": generator.sites(),
        "landed_pages": generator.with_copies(generator.pages()),
        "api_calls": generator.with_copies(generator.calls()),
        "search_raw": generator.raw_records(),
        "search_fact": facts,
        "search_fact_v2": generator.damaged_copy(facts),
        "progress_log": generator.with_copies(generator.progress(260)),
        "progress_v2": generator.with_copies(
            [row for row in generator.progress(60) if None not in row[1:3]]
        ),
        "error_log": generator.with_copies(generator.errors()),
        "run_requests": generator.requests(),
        "source_replies": generator.replies(),
    }


def nullify_nullable_columns(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with every nullable column set to null."""

    def nullify_row(name: str, row: tuple) -> tuple:
        return tuple(
            value if column in _NON_NULLABLE_COLUMNS[name] else None
            for column, value in zip(TABLES[name].names, row)
        )

    return {
        name: [nullify_row(name, row) for row in rows] for name, rows in tables.items()
    }


class _TestDataGenerator(random.Random):
    def any_of(self, *values):
        return self.choice(values)

    def site_id(self) -> int:
        return self.any_of(0, 1, 1, 1, 2, 3, 4, 5, 9)

    def day(self) -> date:
        return DUE_DATE - timedelta(self.any_of(-1, 0, 0, 1, 2, 3, 4, 5, 6, 9, 40))

    def instant(self) -> datetime:
        seconds = self.any_of(-120, -60, -1, 0, 5, 60, 61, 120, 180, 240, 3_600, 66_600)
        timestamp = TOKYO_MIDNIGHT + timedelta(
            seconds=seconds, microseconds=self.any_of(-1, 0, 0, 1)
        )
        return DST_GAP_TIME if self.random() < 0.03 else timestamp

    def measures(self) -> tuple:
        clicks = self.any_of(None, 0, 0, 1, 2, 9)
        impressions = self.any_of(None, 0, 1, 5, 5, 45)
        return clicks, impressions, self.any_of(None, 0.5, 1.0, 2.5, 20.0, 31.0)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def sites(self) -> list[tuple]:
        return [
            (
                n,
                f"https://site{n}.example/",
                self.any_of(None, DUE_DATE, DUE_DATE, self.day()),
                self.any_of(1, 2, 3, 25_000),
                self.any_of(1, 2, 3, 5, 200),
                n % 2 == 0,
                self.any_of(1, 7, 12),
                self.any_of(1, 3, 7),
            )
            for n in range(8)
        ]

    def record(self) -> dict | None:
        keys = [
            self.choice(QUERIES[:4] * 4 + QUERIES),
            self.choice(PAGES[:2] * 12 + RAW_URLS),
        ]
        keys = self.choices(
            [keys, keys[:1], [*keys, "extra"], [], None], [20, 1, 1, 1, 1]
        )[0]
        row = dict(
            zip(("clicks", "impressions", "position"), self.measures()), keys=keys
        )
        return None if self.random() < 0.04 else row

    def pages(self) -> list[tuple]:
        pages = []
        # Sites 6 and 7 have no progress rows, so there are pending dates in both modes.
        for site_id in [self.site_id() for _ in range(110)] + [6, 7] * 12:
            day, row_limit, total_records = (
                self.day(),
                self.any_of(1, 2, 2, 3, 4),
                self.randrange(9),
            )
            for start_row in range(0, total_records + 1, row_limit):
                records = [
                    self.record()
                    for _ in range(min(row_limit, total_records - start_row))
                ]
                response = (
                    {"rows": records}
                    if records
                    else self.any_of(None, {"rows": None}, {"rows": []})
                )
                if self.random() < 0.88:
                    pages.append(
                        (site_id, day, start_row, row_limit, self.instant(), response)
                    )
        return [
            (page_id, *fields)
            for page_id, fields in zip(self.sample(range(9_999), len(pages)), pages)
        ]

    def calls(self) -> list[tuple]:
        def make_request() -> str:
            payload = {
                "startDate": self.any_of("2024-02-07", "2024-02-08"),
                "rowLimit": 5,
                "startRow": 0,
            }
            return (
                self.choice(BAD_REQUESTS)
                if self.random() < 0.1
                else json.dumps(payload)
            )

        return [
            (
                call_id,
                self.site_id(),
                self.instant(),
                make_request(),
                self.any_of(200, 200, 200, 429, 500, None),
                body,
            )
            for call_id, body in zip(
                self.sample(range(9_999), 9 * len(RESPONSE_BODIES)), RESPONSE_BODIES * 9
            )
        ]

    def raw_records(self) -> list[tuple]:
        return [
            (
                row_no,
                self.site_id(),
                self.day(),
                self.choice(QUERIES),
                self.choice(RAW_URLS),
                *self.measures(),
            )
            for row_no in self.sample(range(400_000), 1_200)
        ]

    def facts(self) -> list[tuple]:
        def make_row(site_id: int, day: date | None) -> tuple:
            clicks, impressions, position = self.measures()
            inserted_at = self.any_of(
                None,
                CUTOFF,
                datetime(2024, 2, 9, 23, 59, 59),
                datetime(2023, 3, 12, 2, 30),
            )
            url = self.any_of(
                *PAGES,
                None,
                *(f"https://s.example/{path}" for path in ("a/1?x", "🍵", "\uffee")),
            )
            return (
                site_id,
                day,
                url,
                self.choice(QUERIES),
                impressions,
                clicks,
                position,
                inserted_at,
            )

        history = [
            make_row(1, DUE_DATE - timedelta(days_ago))
            for days_ago in range(58)
            for _ in range(self.any_of(0, 4, 5, 10, 10, 10, 20, 21))
        ]
        rows = (
            history
            + [
                make_row(self.site_id(), self.day() if n % 9 else None)
                for n in range(330)
            ]
            + [make_row(11, None)]
        )
        rows += [make_fact("a|b", "c"), make_fact("a", "b|c")] + [
            (*row[:-1], RUN_TIME) for row in self.sample(rows, 40)
        ]
        return self.with_copies(rows)

    def damaged_copy(self, facts: list[tuple]) -> list[tuple]:
        copied_rows = [
            row
            for row in facts
            if row[0] < 4 and row[1] and row[1] < DUE_DATE - timedelta(row[0])
        ]
        stale_rows = [(*row[:4], 77, *row[5:]) for row in self.sample(copied_rows, 4)]
        retained_rows = [
            row
            for row in copied_rows
            if self.random() < 0.98 and row[1] != DUE_DATE - timedelta(5)
        ]
        return (
            retained_rows
            + stale_rows
            + self.sample(copied_rows, 4)
            + [make_fact(site_id=12), make_fact(day=date(2023, 1, 1))]
        )

    def progress(self, count: int) -> list[tuple]:
        def make_updated_at() -> datetime | None:
            minutes = self.any_of(-1_110, -1_109, -400, -270, -180, -90, -1, 0, 90)
            timestamp = CUTOFF + timedelta(
                minutes=minutes, seconds=self.any_of(-1, 0, 0, 1)
            )
            return self.choices(
                [timestamp, None, datetime(2023, 3, 12, 2, 30)], [20, 2, 1]
            )[0]

        return [
            (
                self.site_id(),
                self.day() if n % 11 else None,
                self.any_of(None, 0, 0, 2, 2, 3, 4, 25_000),
                self.any_of(None, False, False, False, False, True),
                make_updated_at(),
            )
            for n in range(count)
        ]

    def errors(self) -> list[tuple]:
        def make_entry() -> dict | None:
            value = self.any_of(
                self.day().isoformat(),
                self.day().isoformat(),
                self.choice(RAW_DATE_STRINGS),
            )
            return self.any_of(
                None,
                *(
                    {"name": name, "value": value}
                    for name in ("date", "date", "Date", "%s", None)
                ),
            )

        return [
            (
                error_id,
                self.site_id(),
                self.instant(),
                self.any_of(None, "", "Quota Error"),
                self.any_of("", "two\nlines", "100%s full"),
                self.any_of(None, "", "short", "é🍵" * 300),
                self.any_of(
                    None,
                    [],
                    [None],
                    [make_entry()],
                    [make_entry(), make_entry(), make_entry()],
                    [make_entry(), make_entry()],
                ),
            )
            for error_id in range(150)
        ]

    def requests(self) -> list[tuple]:
        return [
            (
                run_id,
                self.site_id(),
                self.instant(),
                self.any_of(None, False, True),
                self.choice(RAW_DATE_STRINGS[:8] * 2 + RAW_DATE_STRINGS),
                self.choice(RAW_DATE_STRINGS[:8] * 2 + RAW_DATE_STRINGS),
            )
            for run_id in range(300)
        ]

    def replies(self) -> list[tuple]:
        def make_response() -> tuple:
            valid_body = json.dumps(
                {"rows": [self.record() for _ in range(self.randrange(4))]}
            )
            error_response = self.any_of(
                400, 401, 403, 429, 500, 503, None
            ), self.choice(ERROR_BODIES)
            return self.any_of(
                (200, valid_body),
                (200, valid_body),
                (200, self.choice(RESPONSE_BODIES)),
                error_response,
                error_response,
            )

        attempts = [
            (site_id, DUE_DATE - timedelta(days_ago), start_row, attempt)
            for site_id, days_ago, start_row, attempt in product(
                range(1, 9), range(-1, 12), range(6), range(1, 6)
            )
            for _ in range(self.any_of(0, 1, 1, 1, 2))
        ]
        reply_ids = self.sample(range(99_999), len(attempts))
        return [
            (reply_id, *attempt, *make_response())
            for reply_id, attempt in zip(reply_ids, attempts)
        ]
