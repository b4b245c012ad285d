"""Compare page chains and first completions with brute-force results, for single-row and blockwise traversal."""

import random
from collections import Counter, defaultdict, namedtuple
from datetime import timedelta

import pytest
from pyspark.sql.types import LongType, StructType

from searchperf.operators.chains import follow_chains
from searchperf.operators.completion import find_first_completions, get_page_spans
from searchperf.schemas import PAGE
from tests.helpers import count_rows
from tests.made_up import DUE_DATE, TOKYO_MIDNIGHT

HEADER_SCHEMA = StructType(PAGE.fields[:-1]).add("record_count", LongType())
START_SCHEMA = StructType(PAGE.fields[1:3]).add("first_row", LongType())
Header = namedtuple("Header", HEADER_SCHEMA.names)


def make_refetched_headers() -> list[Header]:
    """Generate headers for site-days refetched with page sizes from 1 to 25,000, with some pages missing."""
    rng, headers = random.Random(5), []
    for site_id in range(60):
        scale = rng.choice([1, 50, 512, 6_250])
        for _ in range(rng.randrange(1, 4)):
            row_limit = scale * rng.choice([1, 2, 3, 4])
            total_records = scale * rng.choice([0, 12, 96, 96, 360]) + rng.randrange(2)
            for start_row in range(0, total_records + 1, row_limit):
                if rng.random() < 0.995:
                    landed_at = TOKYO_MIDNIGHT + timedelta(seconds=rng.randrange(400))
                    record_count = min(row_limit, total_records - start_row)
                    headers.append(
                        Header(
                            len(headers),
                            site_id,
                            DUE_DATE,
                            start_row,
                            row_limit,
                            landed_at,
                            record_count,
                        )
                    )
    return headers + rng.sample(headers, 50)


def build_expected_chains(
    headers: list[Header], start_offsets: dict[int, int]
) -> Counter:
    latest_headers = {
        (h.site_id, h.start_row): h
        for h in sorted(headers, key=lambda h: (h.landed_at, h.page_id))
    }
    chains = Counter()
    for site_id, offset in start_offsets.items():
        for page_index in range(len(headers)):
            if (header := latest_headers.get((site_id, offset))) is None:
                break
            chains[header.page_id, page_index] += 1
            offset = (
                offset + header.record_count
                if header.record_count == header.row_limit
                else None
            )
    return chains


@pytest.mark.parametrize("max_steps_per_row", [10_000, 40, 3])
def test_chains_from_offset_zero(frame, max_steps_per_row):
    headers = make_refetched_headers()
    chains_df = follow_chains(
        frame(headers, HEADER_SCHEMA), max_steps_per_row=max_steps_per_row
    )
    assert count_rows(chains_df, "page_id", "page_index") == build_expected_chains(
        headers, dict.fromkeys(range(60), 0)
    )


@pytest.mark.parametrize("max_steps_per_row", [10_000, 40])
def test_chains_from_saved_offsets(frame, max_steps_per_row):
    headers = make_refetched_headers()
    start_offsets = {
        header.site_id: header.start_row
        for header in random.Random(6).sample(headers, 150)
    } | {0: 7, 99: 0}
    start_offsets_df = frame(
        [(site_id, DUE_DATE, offset) for site_id, offset in start_offsets.items()],
        START_SCHEMA,
    )
    chains_df = follow_chains(
        frame(headers, HEADER_SCHEMA), start_offsets_df, max_steps_per_row
    )
    assert count_rows(chains_df, "page_id", "page_index") == build_expected_chains(
        headers, start_offsets
    )


@pytest.mark.parametrize("max_steps_per_row", [10_000, 40, 1])
def test_first_completions(frame, max_steps_per_row):
    headers = make_refetched_headers()
    reachable_at = {(site_id, 0): TOKYO_MIDNIGHT for site_id in range(60)}
    completions_by_site = defaultdict(list)
    for header in sorted(headers, key=lambda h: h.start_row):
        if (header.site_id, header.start_row) in reachable_at:
            ready_at = max(
                reachable_at[header.site_id, header.start_row], header.landed_at
            )
            end_offset = header.start_row + header.record_count
            if header.record_count < header.row_limit:
                completions_by_site[header.site_id].append((ready_at, end_offset))
            else:
                reachable_at[header.site_id, end_offset] = min(
                    ready_at, reachable_at.get((header.site_id, end_offset), ready_at)
                )

    actual_rows = (
        find_first_completions(
            get_page_spans(frame(headers, HEADER_SCHEMA)), max_steps_per_row
        )
        .toArrow()
        .to_pylist()
    )
    assert len(actual_rows) == len(completions_by_site) > 30
    assert {
        row["site_id"]: (row["completed_at"], row["records"]) for row in actual_rows
    } == {
        site_id: min(completions)
        for site_id, completions in completions_by_site.items()
    }
