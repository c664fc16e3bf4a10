"""Settings shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from studyloom.sources.database import Database, DatabaseTable


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        as_of: The run timestamp, normalized to naive UTC and truncated to seconds. Used as the load timestamp
            of every table and as "now" in every report. Defaults to the run's start time.
        target: Directory for published tables and streaming checkpoints. If unset, each run writes to a new
            directory under ``spark.checkpoint.dir``.
        study_url: URL prefix prepended to the registry number in ``clinicalTrialLink``.
        reuse_published: Whether reports read the tables already loaded into ``target`` instead of recomputing
            them from the raw responses.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        poll_seconds: Trigger interval at which long-running streams poll for new files. If unset, a stream
            processes the available data and stops.
        source_tables: Raw tables, such as ``publications``, to read from a relational database instead of
            the landing zone.
        reporting_database: Relational database that receives a copy of every loaded table and reporting view.
        catalog_schema: Spark catalog schema in which loaded tables and reports are registered as persistent views.
    """

    as_of: datetime | None = None
    target: str | None = None
    study_url: str = "https://registry.example/study/"
    reuse_published: bool = False
    files_per_batch: int = 10_000
    poll_seconds: int | None = None
    source_tables: Mapping[str, DatabaseTable] = field(default_factory=dict)
    reporting_database: Database | None = None
    catalog_schema: str | None = None

    def __post_init__(self) -> None:
        if self.as_of:
            as_of_utc = (
                self.as_of.astimezone(timezone.utc) if self.as_of.tzinfo else self.as_of
            )
            object.__setattr__(
                self, "as_of", as_of_utc.replace(microsecond=0, tzinfo=None)
            )
        if self.reuse_published and not self.target:
            raise ValueError(
                "reuse_published needs the target that holds the published tables"
            )


DEFAULTS = Settings()
