"""Periodic reloading of a cached value, such as the registry, while a stream runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import Generic, TypeVar

log = logging.getLogger(__name__)

RELOAD_INTERVAL_S = 300

T = TypeVar("T")


class Reloading(Generic[T]):
    """A cached value that is reloaded on access once the clock has passed a multiple of `every_s`.

    If a reload fails, the last successfully loaded value is returned and the next call retries. `load` must
    therefore return a materialised value rather than a lazy view of its source, e.g. a checkpointed DataFrame.
    """

    def __init__(
        self,
        load: Callable[[], T],
        every_s: int = RELOAD_INTERVAL_S,
        clock: Callable[[], float] = time.time,
    ) -> None:
        self._load = load
        self._every_s = every_s
        self._clock = clock
        self._period: float | None = None
        self._value: T

    def get(self) -> T:
        """Return the value, reloading it if expired. Load errors are raised only if no load has succeeded yet."""
        period = self._clock() // self._every_s
        if period != self._period:
            try:
                self._value = self._load()
            except Exception:
                if self._period is None:
                    raise
                log.exception("Reloading failed; going on with the last good copy")
            else:
                self._period = period
        return self._value
