"""Listings full refresh: fetch, land and validate a daily export, then replace the table with it."""

import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when
from pyspark.sql.types import DateType, StructField, StructType

from citymart import schemas
from citymart.jobs.deliveries import (
    UNREACHABLE,
    ValidatedBatch,
    LoadOutcome,
    stage_and_validate_batches,
)
from citymart.sinks.landing import land_ndjson, landing_folder_name
from citymart.sinks.warehouse import Warehouse
from citymart.sources.fetching import SourceUnreachable
from citymart.sources.lines import count_lines_with_multiline_strings
from citymart.sources.ndjson import parse_lines, read_ndjson

log = logging.getLogger(__name__)

LOADED = "loaded"
MISSING = "missing"
REJECTED = "rejected"


def land_exports(warehouse: Warehouse, days: Sequence[date]) -> dict[date, str]:
    """Fetch and land each day's export for the configured country, and return the landing folders by day."""
    settings = warehouse.settings
    lines_df = settings.export.read(warehouse.spark, days, settings.country)
    landing_folders = land_ndjson(lines_df, settings.landing_root, days)
    for ds, folder in landing_folders.items():
        log.info("landed the export of %s in %s", ds, folder)
    return landing_folders


def validate_extracts(
    warehouse: Warehouse, landing_folders: dict[date, str]
) -> dict[date, ValidatedBatch]:
    """Parse and validate the landing folders in one scan. Any invalid source line rejects that day's extract."""
    if not landing_folders:
        return {}
    lines_df = read_ndjson(
        warehouse.spark, list(landing_folders.values()), schemas.LISTINGS
    )
    dated_df = lines_df.withColumn(
        "ds", to_date(landing_folder_name(col("path")), "yyyyMMdd")
    )
    # ds is the partition column and is only stored in the path, so keep a copy in the rows for read_extracts.
    extracts = stage_and_validate_batches(
        warehouse,
        dated_df.selectExpr(
            "ds", "ds AS extracted_on", *schemas.LISTINGS.names, "reason"
        ),
    )
    for ds, folder in landing_folders.items():
        if multiline_count := count_lines_with_multiline_strings(
            warehouse.spark, folder
        ):
            extracts[ds] = replace(
                extracts[ds],
                faults=extracts[ds].faults | {"line_break_in_string": multiline_count},
            )
    return extracts


def refresh_listings(warehouse: Warehouse, days: Sequence[date]) -> list[LoadOutcome]:
    """Replace the listings table with each day's extract, in order.

    A missing, rejected or unreachable export leaves the table unchanged. All days are fetched and
    validated before any is published. An extract older than the current one is stored for that day's
    mart but does not become the current snapshot.
    """
    landing_folders, errors = _land_reachable_exports(warehouse, days)
    extracts = validate_extracts(warehouse, landing_folders)
    outcomes = []
    for ds in days:
        if ds in errors:
            outcomes.append(LoadOutcome(ds, UNREACHABLE, errors[ds]))
        elif ds not in extracts:
            outcomes.append(LoadOutcome(ds, MISSING, "the export has no lines"))
        elif extracts[ds].faults:
            log.warning("rejected the listings of %s: %s", ds, extracts[ds].reason)
            outcomes.append(LoadOutcome(ds, REJECTED, extracts[ds].reason))
        else:
            current = warehouse.listings.current()
            is_outdated = _is_extract_after(current.label, ds)
            warehouse.listings.adopt_snapshot(
                extracts[ds].folder, ds.isoformat(), is_outdated, after=current
            )
            outcomes.append(LoadOutcome(ds, LOADED, rows=extracts[ds].rows))
    return outcomes


def read_extracts(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Read the listings snapshot for each of ``days``, with the extract date as ``ds``."""
    remaining_labels = set(map(str, days))
    snapshots = []
    for snapshot in warehouse.listings.snapshots():
        if snapshot.label in remaining_labels:
            remaining_labels.remove(snapshot.label)
            snapshots.append(snapshot)
        if not remaining_labels:
            schema = StructType(
                [*schemas.LISTINGS, StructField("extracted_on", DateType())]
            )
            return warehouse.listings.read_snapshots(
                snapshots, schema
            ).withColumnRenamed("extracted_on", "ds")
    raise FileNotFoundError(
        f"the extracts of {', '.join(sorted(remaining_labels))} have expired; rerun those days"
    )


def read_listings_before(warehouse: Warehouse, ds: date) -> DataFrame:
    """Read the latest listings snapshot, excluding extracts dated ``ds`` or later."""
    previous_day = ds - timedelta(days=1)
    snapshots = [
        snapshot
        for snapshot in warehouse.listings.history()
        if not _is_extract_after(snapshot.label, previous_day)
    ]
    return warehouse.listings.read_snapshots(snapshots[-1:])


def load_with_quarantine(
    warehouse: Warehouse, exports: DataFrame, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Load in permissive mode: parse valid lines and quarantine invalid ones unchanged, with a rejection reason.

    Overwrites the ``days`` partitions of ``listing_lines`` and ``listing_quarantine``, and returns both tables.
    """
    is_invalid = col("reason").isNotNull()
    parsed_df = parse_lines(exports, schemas.LISTINGS).withColumn(
        "line", when(is_invalid, col("line"))
    )
    draft_folder = warehouse.draft_folder()
    parsed_df.write.parquet(draft_folder)
    parsed_df = warehouse.spark.read.schema(parsed_df.schema).parquet(draft_folder)
    valid_df = parsed_df.filter(~is_invalid).select(
        "line_id", "ds", *schemas.LISTINGS.names
    )
    quarantined_df = parsed_df.filter(is_invalid).select(*exports.columns, "reason")
    return (
        warehouse.publish_days("listing_lines", valid_df, days),
        warehouse.publish_days("listing_quarantine", quarantined_df, days),
    )


def _is_extract_after(label: str, ds: date) -> bool:
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", label)) and label > ds.isoformat()


def _land_reachable_exports(
    warehouse: Warehouse, days: Sequence[date]
) -> tuple[dict[date, str], dict[date, str]]:
    """Return landing folders and fetch errors by day. If the combined fetch fails, retry each day separately.

    Errors unrelated to fetching, such as a full disk, are re-raised.
    """
    try:
        return land_exports(warehouse, days), {}
    except (SourceUnreachable, PySparkException, Py4JJavaError) as error:
        if not SourceUnreachable.caused(error):
            raise
        if len(days) == 1:
            log.warning("could not fetch the export of %s: %s", days[0], error)
            return {}, {days[0]: "the fetch failed"}
    landing_folders, errors = {}, {}
    for ds in days:
        day_folders, day_errors = _land_reachable_exports(warehouse, [ds])
        landing_folders |= day_folders
        errors |= day_errors
    return landing_folders, errors
