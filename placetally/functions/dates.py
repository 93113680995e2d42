"""Date parsing for feed headers and staged records."""

from __future__ import annotations

import datetime as _dt
import re as _re

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetally.functions.strings import ColumnOrName, _col

# Feed date headers look like ``d_3_1_20``: month, day and two-digit year
# (read as 20YY) after a ``d_`` prefix. Headers of downloaded files are
# written ``3/1/20``, ``3/1/2020`` or ``2020-3-1``.
PREFIXED_HEADER = r"^d_([0-9]{1,2}_[0-9]{1,2}_[0-9]{2})$"
PLAIN_HEADER_FORMATS = ("M/d/yy", "M/d/yyyy", "yyyy-M-d")


def parse_date_labels(c: ColumnOrName, formats: tuple[str, ...] = PLAIN_HEADER_FORMATS) -> Column:
    """Date of a feed column header, or null when the header is unreadable.

    ``d_M_D_YY`` headers read as M/D/20YY; other headers are tried against
    ``formats`` in order. Parsing is strict: ``d_2_30_20`` is null.
    """
    c = _col(c)
    prefixed = F.try_to_date(F.regexp_extract(c, PREFIXED_HEADER, 1), "M_d_yy")
    plain = [F.try_to_date(c, f) for f in formats]
    return F.when(c.startswith("d_"), prefixed).otherwise(F.coalesce(*plain))


def parse_iso_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date; null for anything else (2020-02-30,
    month 13, surrounding spaces)."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def stamp_load_time(at: _dt.datetime | None = None) -> Column:
    """The load time stamped on fact rows and log entries: a fixed literal so
    that every row of one table write carries the same value."""
    return F.lit(at or _dt.datetime.now()).cast("timestamp")


def parse_header(header: str) -> _dt.date | None:
    """The date of one feed column header, by the rules of
    ``parse_date_labels``; for reading a feed's schema on the driver."""
    m = _re.fullmatch(r"d_([0-9]{1,2})_([0-9]{1,2})_([0-9]{2})", header)
    candidates = []
    if m:
        candidates.append((2000 + int(m.group(3)), int(m.group(1)), int(m.group(2))))
    elif not header.startswith("d_"):
        for pattern, order in (
            (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "mdy2"),
            (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy"),
            (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd"),
        ):
            p = _re.fullmatch(pattern, header)
            if p:
                a, b, c = (int(g) for g in p.groups())
                candidates.append({"mdy2": (2000 + c, a, b), "mdy": (c, a, b), "ymd": (a, b, c)}[order])
                break
    for year, month, day in candidates:
        try:
            return _dt.date(year, month, day)
        except ValueError:
            return None
    return None
