"""User-configurable report settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.functions.tariffs import (
    DEFAULT_TARIFFS,
    BlockTariff,
    FlatTariff,
    Tariffs,
)

TARIFF_NAMES = ("flat", "block")


@dataclass(frozen=True)
class Settings:
    """Settings shared by all queries.

    Attributes:
        as_of: The report time. Later readings and weather are ignored, which allows point-in-time
            reports. Defaults to the timestamp of the latest reading.
        zone: The time zone that defines calendar days and hours in reports.
        sites: A case-insensitive LIKE pattern that filters reports by site. Defaults to all sites.
        tariffs: The flat and block tariffs used to price energy.
        tariff: The tariff used for the displayed savings: `flat` or `block`.
        legacy_site: The site whose history the single-site legacy store holds.
        now: The latest reading's timestamp, if precomputed for several reports. Does not filter out later rows.
    """

    as_of: datetime | None = None
    zone: str = DEFAULT_ZONE
    sites: str | None = None
    tariffs: Tariffs = DEFAULT_TARIFFS
    tariff: str | None = None
    legacy_site: str | None = None
    now: datetime | None = None

    def __post_init__(self) -> None:
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone or offset")
        if self.tariff not in (None, *TARIFF_NAMES):
            raise ValueError(f"tariff must be one of {TARIFF_NAMES}")

    @property
    def chosen_tariff(self) -> FlatTariff | BlockTariff:
        """The tariff selected by `tariff`. Defaults to the flat tariff."""
        return self.tariffs.block if self.tariff == "block" else self.tariffs.flat


DEFAULTS = Settings()
