"""Run identifiers and timestamps, passed explicitly so that results are reproducible."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from lakeloom.errors import SettingsError

LOAD_ID_FORMAT = "%Y%m%d%H%M%S"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the ledger tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def check_load_id(load_id: str) -> str:
    """Validate and return ``load_id``. Only 14-digit IDs may be used in paths."""
    if not re.fullmatch(r"[0-9]{14}", load_id):
        raise SettingsError(f"A load id is 14 digits (yyyyMMddHHmmss), not {load_id!r}")
    return load_id


@dataclass(frozen=True)
class RunContext:
    """Context for one job run. Business dates use the time zone ``zone``; audit timestamps use UTC."""

    job_name: str = "lakeloom"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    zone: str = "Asia/Shanghai"

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise SettingsError("The run clock needs a time zone")

    @property
    def utc(self) -> datetime:
        return self.clock.astimezone(timezone.utc)

    @property
    def local(self) -> datetime:
        return self.clock.astimezone(ZoneInfo(self.zone))

    @property
    def utc_date(self) -> date:
        return self.utc.date()

    @property
    def utc_text(self) -> str:
        return self.utc.strftime(TIME_FORMAT)

    @property
    def local_text(self) -> str:
        return self.local.strftime(TIME_FORMAT)

    @property
    def load_id(self) -> str:
        """The default load ID for this run, derived from its UTC timestamp."""
        return self.utc.strftime(LOAD_ID_FORMAT)
