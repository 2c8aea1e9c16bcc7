"""Column expressions: text normalisation, number parsing and ratios."""

from siting.functions.numbers import (
    positive_ratio,
    rounded_share,
    share_or_zero,
    to_count,
    to_number,
    weighted_score,
)
from siting.functions.text import (
    NULL_TOKENS,
    join_connectors,
    name_key,
    normalize_city,
    normalize_county,
    null_if_token,
    strip_space,
    title_case,
)

__all__ = [
    "NULL_TOKENS",
    "join_connectors",
    "name_key",
    "normalize_city",
    "normalize_county",
    "null_if_token",
    "positive_ratio",
    "rounded_share",
    "share_or_zero",
    "strip_space",
    "title_case",
    "to_count",
    "to_number",
    "weighted_score",
]
