"""Test column functions against explicit cases and Python's standard library."""

import random
from datetime import date, datetime, timezone
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from searchperf.functions.clock import (
    as_utc,
    iso_date,
    seconds_between,
    tokyo_time,
    typed_date,
)
from searchperf.functions.strict_json import parse_object
from searchperf.functions.text import distinct_terms
from searchperf.functions.urls import has_broken_host, normalized_url, site_section
from searchperf.schemas import REQUEST
from searchperf.session import temporary_setting
from tests.made_up import DST_GAP_TIME


@pytest.fixture
def applied(frame):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def apply(column_func, texts) -> dict:
        df = frame([(text,) for text in texts], StructType().add("text", StringType()))
        return dict(df.select("text", column_func(F.col("text"))).collect())

    return apply


def test_normalized_url(applied):
    expected = {
        "https://s.example/info/entry/843?param=value": "https://s.example/info/entry/843",
        "https://s.example/info/entry/843": "https://s.example/info/entry/843",
        "https://S.example/A/%7e/#part?x": "https://S.example/A/%7e/",
        " \x01HTTPS://s.exa\tmple/a\r\n": "https://s.example/a",
        "https://s.example/a;": "https://s.example/a",
        "https://s.example/a;v=1;": "https://s.example/a;v=1;",
        "https://s.example;": "https://s.example;",
        "/relative?x": "/relative",
        "?": "",
        None: None,
    }
    assert applied(normalized_url, expected) == expected


def test_normalized_url_matches_urllib_and_is_idempotent(applied):
    rng = random.Random(3)
    prefixes = [
        "http://h.example",
        "https://H.example",
        "HTTPS://h.example",
        " \thttp://h.example",
        "//h.example",
    ]
    urls = {
        rng.choice(prefixes)
        + "".join(rng.choices("//;;?#aB.%é \t\n", k=rng.randrange(9)))
        for _ in range(5_000)
    }
    expected = {
        url: urlparse(url)._replace(query="", fragment="").geturl() for url in urls
    }
    assert applied(normalized_url, urls) == expected
    assert all(
        url == renormalized
        for url, renormalized in applied(normalized_url, expected.values()).items()
    )


def test_has_broken_host(applied):
    expected = {
        "http://[bad/": True,
        "//bad]": True,
        "http://[::1]/": False,
        "http://ok/[": False,
        "http://[cut?]": True,
        "no/host//[": False,
        None: False,
    }
    assert applied(has_broken_host, expected) == expected


def test_site_section(applied):
    expected = {
        "https://s.example/News/1": "News",
        "https://s.example/a": "a",
        "https://s.example": "",
        "": "",
    }
    assert applied(site_section, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_tokyo_time_ignores_session_time_zone(spark, zone):
    # 01:30 occurs twice in New York when DST ends; this is the second occurrence.
    ambiguous_time = datetime(2023, 11, 5, 6, 30, tzinfo=timezone.utc)
    start = tokyo_time(F.lit(DST_GAP_TIME))
    end = tokyo_time(F.lit(ambiguous_time))
    with temporary_setting(spark, "spark.sql.session.timeZone", zone):
        row = (
            spark.range(1)
            .select(start.cast("string"), end, seconds_between(start, end))
            .first()
        )
    assert tuple(row) == (
        "2023-03-12 02:30:00",
        datetime(2023, 11, 5, 15, 30),
        (238 * 24 + 13) * 3_600,
    )


def test_as_utc_converts_from_tokyo_time():
    assert as_utc(datetime(2024, 2, 10, 8, 45)) == datetime(
        2024, 2, 9, 23, 45, tzinfo=timezone.utc
    )


def test_dates_are_parsed_strictly(applied):
    invalid_dates = dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2024-02-08\n",
            "2024-02-08 00:00",
            "2024",
            "+2024-02-08",
        ]
    )
    texts = ["2024-02-29", "2024-2-9", *invalid_dates]
    assert applied(iso_date, texts) == {
        "2024-02-29": date(2024, 2, 29),
        "2024-2-9": None,
        **invalid_dates,
    }
    assert applied(typed_date, texts) == {
        "2024-02-29": date(2024, 2, 29),
        "2024-2-9": date(2024, 2, 9),
        **invalid_dates,
    }


def test_parse_object_requires_single_object_matching_schema(applied):
    # The malformed inputs are synthetic.
    invalid_inputs = [
        '{"startRow": 1} x',
        '{"startRow": "1"}',
        '[{"startRow": 1}]',
        '{"a": NaN}',
        "null",
        "",
        None,
    ]
    expected = {
        '{"startRow": 1, "x": {}}': (None, 1, None),
        " {} ": (None, None, None),
        **dict.fromkeys(invalid_inputs),
    }
    assert applied(lambda text: parse_object(text, REQUEST), expected) == expected


def test_distinct_terms_normalizes_case_width_and_whitespace(applied):
    expected = {
        "Ｔｅａ　tea  TEA,\tｶﾞ ": ["tea", "tea,", "ガ"],
        "café": ["café"],
        " ": [],
        "": [],
    }
    assert applied(distinct_terms, expected) == expected
