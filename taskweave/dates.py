"""Helpers for day parameters given as dates or ISO text."""

from __future__ import annotations

import datetime as dt


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))
