"""Business settings of the warehouse.

The values below are the nightly load's fixed rules; every job takes a
``Settings`` so a deployment can change them without touching code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, replace

# Category names the nightly load drops without logging, compared as exact text
# (the misspelt first entry and the double space in the fourth are part of the rule).
CATEGORY_BLOCKLIST = (
    "НЕ ИСПОЛЬЗУМЕ",
    "ПАРТНЕРЫ",
    "Нераспределенные категории",
    "Нераспределенные  товары",
    "Пусто",
    "Трубы",
    "НЕ ИСПОЛЬЗУЕМ",
    "Нераспределенные товары",
)

# Label given to names written as '' or 'NULL' ("undefined").
DEFAULT_LABEL = "Не определено"

# Russian month names, January to December, as the marts publish them.
MONTH_NAMES = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)

# Value of the reorder flag column ("yes").
REORDER_FLAG = "Да"

# Day 0 of the spreadsheet day numbers used by stock snapshots (44377 = 2021-06-30).
SERIAL_DAY_ZERO = dt.date(1899, 12, 30)


@dataclass(frozen=True)
class Settings:
    """Parameters of the nightly load and the marts."""

    as_of: dt.date = dt.date(2021, 6, 30)
    # The day a job is started, unless a day is given.
    run_date: dt.date | None = None
    first_year: int = 2020
    reorder_limit: int = 2
    blocklist: tuple[str, ...] = CATEGORY_BLOCKLIST
    default_label: str = DEFAULT_LABEL
    month_names: tuple[str, ...] = MONTH_NAMES
    reorder_flag: str = REORDER_FLAG

    def dated(self) -> Settings:
        """These settings with the run day filled in."""
        return self if self.run_date else replace(self, run_date=dt.date.today())

    def digest(self) -> str:
        """A short name for exactly these settings."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:12]
