"""Column expressions. Every function takes and returns ``Column`` objects and
stays inside Spark's JVM expression engine (no Python UDFs)."""

from placetally.functions.strings import (
    clean_county_name,
    compose_fips,
    strip_edges,
    strip_label,
    title_case,
    truncate_message,
    zero_pad,
)
from placetally.functions.dates import parse_date_labels, parse_iso_date, stamp_load_time
from placetally.functions.numbers import whole_number, to_count

__all__ = [
    "clean_county_name",
    "compose_fips",
    "strip_edges",
    "strip_label",
    "title_case",
    "truncate_message",
    "zero_pad",
    "parse_date_labels",
    "parse_iso_date",
    "stamp_load_time",
    "whole_number",
    "to_count",
]
