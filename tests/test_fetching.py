"""Test splitting a download into multiple requests, using a fake service with no network access."""

import io
import json
from collections import Counter
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citymart.jobs.listings import refresh_listings
from citymart.sources.export import RemoteExport, SplitOptions
from citymart.sources.fetching import (
    Fetch,
    SourceUnreachable,
    fetch_line_batches,
    split_line_batches,
)
from tests.support import multiset, day, make_listing_line, rows

# Placeholder URL; no requests are sent to it.
URL = "http://listings.invalid/exports/jsonl"
CITIES = (
    ["Paris"] * 30
    + ['L\'"Île"'] * 12
    + ["Pau"] * 6
    + ["Nice"] * 5
    + ["Sète", None, None]
)
LINES = [
    make_listing_line(key, city, column_19="France") for key, city in enumerate(CITIES)
]
CONTENT = "".join(f"{line}\n" for line in LINES).encode()


class FlakyResponse(io.BytesIO):
    """A response whose connection is reset after ``limit`` bytes."""

    def __init__(self, body: bytes, headers: dict, limit: int):
        super().__init__(body[:limit])
        self.headers = headers
        self.is_cut = limit < len(body)

    def read(self, size=-1):
        if not (chunk := super().read(size)) and self.is_cut:
            raise ConnectionResetError
        return chunk


@dataclass
class FlakyService:
    """A fake service that resets the connection after ``n * stamina`` bytes of its n-th response."""

    content: bytes = CONTENT
    tag: str | None = None
    stamina: int = 10**9
    requests: list[dict] = field(default_factory=list)

    def __call__(self, url: str, headers: dict) -> FlakyResponse:
        self.requests.append(headers)
        body, response_headers = self._body(url), {}
        if (
            self.tag
            and "Range" in headers
            and headers.get("If-Range", self.tag) == self.tag
        ):
            start, _, end = headers["Range"].removeprefix("bytes=").partition("-")
            response_headers = {
                "Content-Range": f"bytes {start}-{end or len(body) - 1}/{len(body)}",
                "ETag": self.tag,
            }
            body = body[int(start) : int(end or len(body)) + 1]
        return FlakyResponse(body, response_headers, self.stamina * len(self.requests))

    def _body(self, url: str) -> bytes:
        query = parse_qs(urlsplit(url).query)
        if urlsplit(url).path == "/facets":
            values = [
                {"value": city, "count": count}
                for city, count in Counter(CITIES).items()
                if count > 2
            ]
            return json.dumps(
                {"facets": [{"name": query["facet"][0], "facets": values}]}, indent=1
            ).encode()
        included, excluded = (
            [
                json.loads(param.removeprefix("city:"))
                for param in query.get(name, [])
                if param.startswith("city:")
            ]
            for name in ("refine", "exclude")
        )
        filtered_lines = (
            line
            for line, city in zip(LINES, CITIES)
            if city in (included or CITIES) and city not in excluded
        )
        return (
            "\n".join(filtered_lines).encode() if included or excluded else self.content
        )


def fetch_all_lines(requests: list[Fetch], service: FlakyService) -> list[bytes]:
    return [
        line
        for request in requests
        for batch in fetch_line_batches(request, service)
        for line in batch
    ]


@pytest.mark.parametrize("tag", ['"1"', None])
@settings(deadline=None, max_examples=200)
@given(
    st.text("aé\r\n", min_size=1, max_size=30), st.integers(1, 12), st.integers(1, 9)
)
def test_yields_each_line_once_for_any_range_size_and_reset_offset(
    tag, text, range_bytes, reset_after_bytes
):
    service = FlakyService(text.encode(), tag, reset_after_bytes)
    requests = SplitOptions(range_bytes=range_bytes).fetches(URL, service)
    assert len(requests) == (-(-len(service.content) // range_bytes) if tag else 1)
    assert fetch_all_lines(requests, service) == [
        line for batch in split_line_batches([service.content]) for line in batch
    ]


def test_interrupted_range_request_resumes_from_last_offset():
    service = FlakyService(tag='"1"', stamina=700)
    fetch_all_lines([Fetch(URL, 101, 2500, '"1"')], service)
    assert [headers["Range"] for headers in service.requests] == [
        "bytes=100-",
        "bytes=800-",
        "bytes=2200-",
    ]


@pytest.mark.parametrize("tag", ['"1"', None])
def test_resume_raises_when_content_has_changed(tag):
    service = FlakyService(tag=tag, stamina=700)
    batches = fetch_line_batches(Fetch(URL, validator=tag), service)
    next(batches)
    service.content, service.tag = CONTENT.replace(b"Paris", b"Lille"), tag and '"2"'
    with pytest.raises(SourceUnreachable, match="changed"):
        next(batches)


def test_fetch_raises_after_max_retries_without_progress():
    service = FlakyService(stamina=0)
    with pytest.raises(SourceUnreachable):
        fetch_all_lines([Fetch(URL)], service)
    assert len(service.requests) == 6


def test_splits_by_facet_with_final_catch_all_when_ranges_are_unavailable():
    service = FlakyService(tag='W/"weak"')
    requests = SplitOptions("city", facet_lines=10).fetches(URL, service)
    assert [len(fetch_all_lines([request], service)) for request in requests] == [
        30,
        12,
        11,
        3,
    ]


@pytest.mark.parametrize("tag", ['"1"', None])
def test_single_url_is_split_into_resumable_tasks(spark, new_warehouse, tag):
    export = RemoteExport(
        (URL,),
        SplitOptions("city", range_bytes=1000, facet_lines=10),
        FlakyService(tag=tag, stamina=90),
    )
    assert export.read(spark, [day(2)], "France").rdd.getNumPartitions() == 4
    warehouse = new_warehouse(export=export)
    refresh_listings(warehouse, [day(2)])
    assert rows(warehouse.listings.read(), "id", "city") == multiset(*enumerate(CITIES))
