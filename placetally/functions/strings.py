"""String cleaning for codes and place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters Python's str.strip() treats as white space: ASCII white space,
# the information separators 0x1C-0x1F, NEL, and every Unicode separator.
_EDGE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"

# A maximal run of letters, or a maximal run of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"

# Long enough to mean "to the end of the string" for substring().
_REST = 1 << 30


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c: ColumnOrName, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width`` characters, like ``str.zfill``.

    Never truncates (``123456`` stays), keeps a leading sign in front of the
    zeros (``-12`` becomes ``-0012``) and turns the empty string into zeros.
    Plain ``lpad`` would truncate and put zeros before the sign.
    """
    c = _col(c)
    signed = c.startswith("-") | c.startswith("+")
    body = F.when(signed, F.substring(c, 2, _REST)).otherwise(c)
    target = F.greatest(F.lit(width) - signed.cast("int"), F.length(body))
    padded = F.lpad(body, target, F.lit("0"))
    return F.when(signed, F.concat(F.substring(c, 1, 1), padded)).otherwise(padded)


def strip_edges(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes
    ASCII spaces; county names carry no-break spaces)."""
    return F.regexp_replace(_col(c), f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", "")


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    This is not ``initcap``: a letter after any non-letter starts a new word,
    so ``o'brien`` gives ``O'Brien``, ``miami-dade`` gives ``Miami-Dade`` and
    ``St. Mary's`` gives ``St. Mary'S``.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, _REST))),
        ).otherwise(t),
    )
    return F.array_join(cased, "")


def strip_label(c: ColumnOrName, label: str) -> Column:
    """Text before the first ``label`` (case-sensitive), stripped and title-cased:
    ``Rilmonzel Region`` gives ``Rilmonzel``."""
    return title_case(strip_edges(F.substring_index(_col(c), label, 1)))


def clean_county_name(c: ColumnOrName) -> Column:
    """County name without its kind: the text before the first ``County``, else
    before the first ``Parish``, else all of it; then stripped and title-cased.

    Matching is case-sensitive, so ``Baltimore city`` keeps ``City`` and
    ``lake county`` keeps ``County``.
    """
    c = _col(c)
    before = (
        F.when(c.contains("County"), F.substring_index(c, "County", 1))
        .when(c.contains("Parish"), F.substring_index(c, "Parish", 1))
        .otherwise(c)
    )
    return title_case(strip_edges(before))


def compose_fips(state: ColumnOrName, county: ColumnOrName) -> Column:
    """Five-character county code from the state and county parts; null if
    either part is null."""
    return F.concat(_col(state), _col(county))


def truncate_message(c: ColumnOrName, n: int = 250) -> Column:
    """First ``n`` characters, for error messages stored in the error log."""
    return F.substring(_col(c), 1, n)
