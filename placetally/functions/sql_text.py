"""DuckDB SQL texts of the column rules, used to state what the jobs return
in plain SQL over the input tables (the ``*_SQL`` constants of the plans)."""

from __future__ import annotations

_EDGE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def pad(expr: str, width: int) -> str:
    """``zero_pad`` in SQL: zeros after any sign, never truncating."""
    return (
        f"(CASE WHEN ({expr}) LIKE '-%' OR ({expr}) LIKE '+%' "
        f"THEN left({expr}, 1) || lpad(substr({expr}, 2), CAST(greatest({width - 1}, length({expr}) - 1) AS INTEGER), '0') "
        f"ELSE lpad({expr}, CAST(greatest({width}, length({expr})) AS INTEGER), '0') END)"
    )


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_EDGE}+|{_EDGE}+$', '', 'g')"


def title(expr: str) -> str:
    """``title_case`` in SQL: each run of letters capitalised."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')"
    )


def before(expr: str, label: str) -> str:
    return f"split_part({expr}, '{label}', 1)"


def county_name(expr: str) -> str:
    inner = (
        f"(CASE WHEN contains({expr}, 'County') THEN {before(expr, 'County')} "
        f"WHEN contains({expr}, 'Parish') THEN {before(expr, 'Parish')} ELSE {expr} END)"
    )
    return title(strip(inner))


def csv_field(line: str, i: int) -> str:
    """Field ``i`` (1-based) of a CSV line: quotes removed, doubled quotes
    undone, empty as null."""
    raw = f"regexp_extract_all({line}, '(\"(?:[^\"]|\"\")*\"|[^,]*)(?:,|$)', 1)[{i}]"
    unquoted = (
        f"(CASE WHEN {raw} LIKE '\"%\"' AND length({raw}) >= 2 "
        f"THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END)"
    )
    return f"NULLIF({unquoted}, '')"


def whole(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({expr}, '^[+-]?[0-9]+') AS BIGINT) END)"
    )


def iso_date(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({expr} AS DATE) END)"


def feed_date(expr: str) -> str:
    return f"CAST(try_strptime(substr({expr}, 3), '%m_%d_%y') AS DATE)"
