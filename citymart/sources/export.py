"""Read the listings export as JSON lines from an HTTP service, a mirror, or the archive.

Downloads run on the executors. A URL is split into byte ranges if the service supports them, and otherwise by facet
value. Each request runs as one task that streams its response. Mirror files are split and read by Spark.
"""

import json
import urllib.parse
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import product
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citymart import schemas
from citymart.functions.dates import ds_in
from citymart.operators.conform import filter_by_facets
from citymart.sources.fetching import (
    Fetch,
    Opener,
    SourceUnreachable,
    split_byte_ranges,
    connect,
    fetch_line_batches,
)
from citymart.sources.files import FileSystem
from citymart.sources.lines import read_lines
from citymart.workers import add_package_to_worker_path

# Query parameters for a full export: no row limit, UTC, field names instead of labels, and WGS 84 coordinates.
EXPORT_PARAMETERS = {
    "limit": "-1",
    "timezone": "UTC",
    "use_labels": "false",
    "epsg": "4326",
}
COUNTRY_FIELD = "column_19"

# Maximum number of facet values that fit in the URL of the catch-all request, which excludes each of them.
MAX_FACET_VALUES = 100


@dataclass(frozen=True)
class SplitOptions:
    """Options for splitting one URL into parallel requests.

    Attributes:
        facet: Single-valued listing field to split by when the service does not support byte ranges.
            Each split is a separate request, so choose a field that does not change during a download.
        range_bytes: Size of each byte range.
        facet_lines: Target number of lines per group of facet values.
    """

    facet: str | None = None
    range_bytes: int = 128 * 1024 * 1024
    facet_lines: int = 250_000

    def fetches(self, url: str, opener: Opener = connect) -> list[Fetch]:
        """Return requests that together cover each line of ``url`` exactly once."""
        if ranges := split_byte_ranges(url, self.range_bytes, opener):
            return ranges
        groups = self._value_groups(url, opener) if self.facet else []
        # The last request is a catch-all for rare values, new values, and lines with no value.
        filters = [{"refine": group} for group in groups] + [
            {"exclude": [value for group in groups for value in group]}
        ]
        return [Fetch(_add_query_parameters(url, parameters)) for parameters in filters]

    def _value_groups(self, url: str, opener: Opener) -> list[list[str]]:
        """Group the most frequent values from the facets endpoint so each group has at least ``facet_lines`` lines."""
        url_parts = urllib.parse.urlsplit(url)
        facets_url = url_parts._replace(
            path=url_parts.path.rpartition("/exports/")[0] + "/facets"
        ).geturl()
        line_batches = fetch_line_batches(
            Fetch(_add_query_parameters(facets_url, {"facet": self.facet})), opener
        )
        facets = json.loads(
            b"\n".join(line for lines in line_batches for line in lines)
        )["facets"]
        values = [
            value
            for facet in facets
            if facet["name"] == self.facet
            for value in facet["facets"]
        ]
        groups, group, n_lines = [], [], 0
        for value in sorted(values, key=lambda value: -value["count"])[
            :MAX_FACET_VALUES
        ]:
            group.append(_facet_filter(self.facet, value["value"]))
            if (n_lines := n_lines + value["count"]) >= self.facet_lines:
                groups, group, n_lines = [*groups, group], [], 0
        return groups


class Export(Protocol):
    def read(
        self, spark: SparkSession, days: Sequence[date], country: str
    ) -> DataFrame:
        """Return the ``ds`` and raw ``line`` of every record exported for ``country`` on ``days``."""


@dataclass(frozen=True)
class RemoteExport:
    """An export fetched from ``locations``; see :func:`read_export`."""

    locations: tuple[str, ...]
    splitting: SplitOptions = SplitOptions()
    opener: Opener = connect

    def read(
        self, spark: SparkSession, days: Sequence[date], country: str
    ) -> DataFrame:
        return read_export(
            spark, self.locations, days, country, self.splitting, self.opener
        )


@dataclass(frozen=True)
class ArchivedExport:
    """Historical exports stored in a Parquet table with columns ``ds``, ``country`` and ``line``."""

    path: str

    def read(
        self, spark: SparkSession, days: Sequence[date], country: str
    ) -> DataFrame:
        archive_df = spark.read.schema(schemas.LISTING_EXPORTS).parquet(self.path)
        return (
            filter_by_facets(archive_df, country=country)
            .filter(ds_in(days))
            .select("ds", "line")
        )


def read_export(
    spark: SparkSession,
    locations: Sequence[str],
    days: Sequence[date],
    country: str,
    split_options: SplitOptions = SplitOptions(),
    opener: Opener = connect,
) -> DataFrame:
    """Fetch each day's export from all ``locations`` in parallel, returning ``ds`` and ``line``.

    A location is an HTTP(S) URL or a mirror file or directory, and may contain ``{ds}`` and ``{country}``
    placeholders. HTTP requests also pass the country as a filter parameter. A day missing from a mirror yields
    no rows, but a missing mirror directory raises :class:`SourceUnreachable`.
    """
    requests, paths_by_day = [], defaultdict(list)
    for ds, location in product(days, locations):
        for uri in resolve_export_uris(spark, location, ds, country):
            if _is_http(uri):
                requests += [
                    (ds, request) for request in split_options.fetches(uri, opener)
                ]
            else:
                paths_by_day[ds].append(uri)
    # Mirror connection failures are retried by the file system client, and then by Spark task retries.
    mirror_dfs = [
        read_lines(spark, paths).select(lit(ds), "line")
        for ds, paths in paths_by_day.items()
    ]
    return reduce(DataFrame.union, mirror_dfs, _download(spark, requests, opener))


def resolve_export_uris(
    spark: SparkSession, location: str, ds: date, country: str
) -> list[str]:
    """Resolve ``location`` for one day to a URL with the export parameters, or to a mirror path if it exists."""
    dated_location = location.replace("{ds}", ds.isoformat())
    if _is_http(location):
        url = dated_location.replace("{country}", urllib.parse.quote(country, safe=""))
        return [
            _add_query_parameters(
                url,
                {**EXPORT_PARAMETERS, "refine": _facet_filter(COUNTRY_FIELD, country)},
            )
        ]
    mirror_root = location.partition("{")[0].rpartition("/")[0]
    filesystem = FileSystem(spark, mirror_root)
    if not filesystem.exists(mirror_root):
        raise SourceUnreachable(f"no such folder: {mirror_root}")
    path = filesystem.qualified(dated_location.replace("{country}", country))
    return [path] if filesystem.exists(path) else []


def _download(
    spark: SparkSession, requests: list[tuple[date, Fetch]], opener: Opener
) -> DataFrame:
    """Download ``requests`` as ``ds`` and ``line`` rows, using one task per request."""

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                ds, request = requests[index]
                for lines in fetch_line_batches(request, opener):
                    yield pa.record_batch(
                        {
                            "ds": pa.repeat(ds, len(lines)),
                            "line": pa.array(lines, pa.binary()),
                        }
                    )

    if not requests:
        return spark.range(0).selectExpr("date(NULL) AS ds", "string(NULL) AS line")
    add_package_to_worker_path(spark)
    indices_df = spark.range(len(requests), numPartitions=len(requests))
    return indices_df.mapInArrow(download_partition, "ds date, line binary").select(
        "ds", col("line").cast("string")
    )


def _facet_filter(field: str, value: str) -> str:
    return f"{field}:{json.dumps(value, ensure_ascii=False)}"


def _add_query_parameters(url: str, parameters: dict) -> str:
    query = urllib.parse.urlencode(parameters, doseq=True)
    return f"{url}{'&' if '?' in url else '?'}{query}" if query else url


def _is_http(uri: str) -> bool:
    return uri.startswith(("http://", "https://"))
