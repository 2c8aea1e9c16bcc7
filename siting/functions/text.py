"""Text expressions used by the cleaning rules.

All of them are built-in Spark expressions, so they run inside the JVM
and, except for the lambda in ``title_case``, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cell values that a headed text export uses for "missing"; together
# with the empty string they read as null.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"]

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separator controls, as a regex class and as a literal set.
SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_COUNTY_SUFFIX = r"(?i) county$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """Null for the empty string and the missing-value tokens, else the value."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (a character-set trim, no regex)."""
    return F.trim(_col(c), F.lit(SPACE_CHARS))


# A Unicode noncharacter, which never occurs in interchanged text, marks the
# spaces that title_case inserts so it can remove exactly those afterwards.
_MARK = "\ufdd0"


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower-case the rest.

    ``o'brien`` gives ``O'Brien`` and ``29th st`` gives ``29Th St``, which
    word-based ``initcap`` alone does not do. Every non-letter is followed by
    a marked space, so ``initcap`` (which starts a word after a space) starts
    one after each non-letter; the marked spaces are then removed. Text of
    ASCII letters and spaces only, the usual place name, needs no markers:
    ``initcap`` alone gives the same answer. Every step is a built-in that
    compiles into the surrounding stage.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, r"(\P{L})", "$1" + _MARK + " ")
    marked = F.regexp_replace(F.initcap(spaced), _MARK + " ", "")
    return F.when(c.rlike("^[A-Za-z ]*$"), F.initcap(c)).otherwise(marked)


def _title_or_null(stripped: Column) -> Column:
    return F.when(stripped != "", title_case(stripped))


def normalize_city(c: Column | str) -> Column:
    """City rule: null tokens, trim, blank to null, title-case each letter run."""
    return _title_or_null(strip_space(null_if_token(c)))


def normalize_county(c: Column | str) -> Column:
    """County rule: as the city rule, after dropping one trailing `` county`` (any case)."""
    without_suffix = F.regexp_replace(strip_space(null_if_token(c)), _COUNTY_SUFFIX, "")
    return _title_or_null(strip_space(without_suffix))


def name_key(c: Column | str) -> Column:
    """Join key for place names: trimmed and lower-cased, suffix kept."""
    return F.lower(strip_space(c))


def join_connectors(c: Column | str) -> Column:
    """Connector field read as JSON text: a list is comma-joined, anything else passes."""
    c = _col(c)
    as_list = F.from_json(c, "array<string>")
    return F.coalesce(F.array_join(as_list, ","), c)
