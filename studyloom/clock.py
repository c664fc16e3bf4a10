"""Default run timestamp, used when the settings do not specify one."""

from __future__ import annotations

from datetime import datetime, timezone

_pinned: datetime | None = None


def now() -> datetime:
    """Return the pinned run time if set, otherwise the current UTC time."""
    return _pinned or datetime.now(timezone.utc)


def set_run_time(run_time: datetime | None) -> None:
    """Pin the run time for subsequent runs in this process, e.g. for a backfill. ``None`` restores the system clock."""
    global _pinned
    _pinned = run_time
