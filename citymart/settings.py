"""Deployment settings for input sources and table locations."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from citymart.sources.export import ArchivedExport, Export, RemoteExport, SplitOptions

COUNTRY = "France"


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. Locations must be Hadoop paths accessible to every executor.

    Attributes:
        warehouse: Root directory for all tables, intermediate data and streaming checkpoints.
        landing: Landing directory for unparsed exports. Defaults to ``<warehouse>/landing``.
        company_files: Input directory for ``yyyy-MM-dd.csv`` files.
        company_batches: Parquet table of validated batches that the daily job reads instead of
            the CSV files. Used to rebuild a warehouse from the archive.
        export: Source of the listings. If unset, runs use the existing listings table.
        country: Country to load listings for.
        raw_namespace: Catalog namespace of the ingested tables.
        mart_namespace: Catalog namespace of the mart and the tables derived from it.
        table_names: Table name overrides, such as ``{"monitoring": "city_counts"}``.
        buckets: Number of buckets for a new company table. Defaults to the cluster's parallelism.
            Aim for about 1 GB per bucket.
    """

    warehouse: str
    landing: str | None = None
    company_files: str | None = None
    company_batches: str | None = None
    export: Export | None = None
    country: str = COUNTRY
    raw_namespace: str = "raw"
    mart_namespace: str = "datamart"
    table_names: Mapping[str, str] = field(default_factory=dict)
    buckets: int | None = None

    def __post_init__(self):
        for name in (
            self.raw_namespace,
            self.mart_namespace,
            *self.table_names.values(),
        ):
            if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
                raise ValueError(f"not a valid namespace or table name: {name!r}")

    @property
    def landing_root(self) -> str:
        return self.landing or f"{self.warehouse}/landing"

    @property
    def inbox(self) -> str:
        if not self.company_files:
            raise ValueError("this job needs the setting company_files")
        return self.company_files

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a JSON file.

        ``export`` is ``{"archive": path}``, or ``{"locations": [...]}`` with any fields of :class:`SplitOptions`.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        match config.pop("export", None):
            case None:
                export = None
            case {"locations": [*locations], **splitting}:
                export = RemoteExport(tuple(locations), SplitOptions(**splitting))
            case {"archive": archive}:
                export = ArchivedExport(archive)
            case other:
                raise ValueError(
                    f"export needs 'locations' or 'archive', not {other!r}"
                )
        return cls(**config, export=export)
