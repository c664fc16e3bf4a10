"""The TOML file that says where the APIs and databases are; ``connections.example.toml`` shows its layout.

Under ``secrets`` a section names environment variables, so the file itself holds no secret.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from studyloom.sources.database import Database, DatabaseTable, DatabaseView
from studyloom.sources.http import Api, Credentials, Endpoint

_SECTIONS = {"apis", "source_database", "reporting_database"}


@dataclass(frozen=True)
class Connections:
    """A parsed connections file. Secrets are resolved lazily, when their section is used."""

    sections: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str) -> Connections:
        """Read a connections file."""
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := sections.keys() - _SECTIONS:
            raise ValueError(
                f"Unknown section(s) in {path}: {', '.join(sorted(unknown))}"
            )
        return cls(sections)

    def apis(self) -> dict[str, Api]:
        """Return the live API for each feed."""
        return {
            feed: Api(_build_endpoint(**section))
            for feed, section in self.sections.get("apis", {}).items()
        }

    def source_tables(self) -> dict[str, DatabaseTable]:
        """Return the raw tables to read from the source database."""
        section = dict(self.sections.get("source_database", {}))
        tables = section.pop("tables", {})
        return {
            table: DatabaseTable(_build_database(**section), **config)
            for table, config in tables.items()
        }

    def reporting_database(self) -> Database | None:
        """Return the database that loaded data is copied to, or ``None`` if not configured."""
        section = self.sections.get("reporting_database")
        return _build_database(**section) if section else None


def _resolve_secrets(secrets: Mapping[str, str] | None) -> dict[str, str]:
    return {name: os.environ[env_var] for name, env_var in (secrets or {}).items()}


def _build_endpoint(
    secrets: Mapping[str, str] | None = None, **fields: Any
) -> Endpoint:
    return Endpoint(credentials=Credentials(**_resolve_secrets(secrets)), **fields)


def _build_database(
    secrets: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
    views: Mapping[str, Mapping[str, Any]] | None = None,
    **fields: Any,
) -> Database:
    database_views = {
        name: DatabaseView(**view) for name, view in (views or {}).items()
    }
    return Database(
        options={**(options or {}), **_resolve_secrets(secrets)},
        views=database_views,
        **fields,
    )
