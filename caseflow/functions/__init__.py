"""Column expressions shared by the jobs: text clean-up, title case, codes and dates."""

from caseflow.functions.text import (
    blank_to_null,
    clean,
    full_name,
    full_name_single_space,
    match_key,
    strip_spaces,
    tidy,
    title_case,
)
from caseflow.functions.codes import (
    add_days,
    band,
    cycle,
    date_parts,
    keep_if,
    offset_key,
    quarter_of,
    recode,
)

__all__ = [
    "add_days",
    "band",
    "blank_to_null",
    "clean",
    "cycle",
    "date_parts",
    "full_name",
    "full_name_single_space",
    "keep_if",
    "match_key",
    "offset_key",
    "quarter_of",
    "recode",
    "strip_spaces",
    "tidy",
    "title_case",
]
