"""Text normalisation as JVM-side column expressions.

All functions take and return ``Column`` objects, so they stay inside Catalyst and
run on the executors without a Python worker.

Conventions used throughout the library:

* Only U+0020 spaces are trimmed; a non-breaking space is ordinary text.
* The empty string counts as NULL (``blank_to_null``), as in the master system.
* ``title_case`` upper-cases the first character of every maximal run of Unicode
  letters and digits and lower-cases the rest of the run; any other character ends
  a word and is kept as it is.  ``F.initcap`` only splits on white space, so it
  would turn ``o'neil-SMITH`` into ``O'neil-smith`` instead of ``O'Neil-Smith``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters and digits; everything else is a separator run.
_WORD_OR_SEPARATOR = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_REST = 1 << 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; everything else is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(_col(c))


def clean(c: Column | str) -> Column:
    """Trim U+0020 spaces; a result that is empty is NULL."""
    return blank_to_null(strip_spaces(c))


def match_key(c: Column | str) -> Column:
    """Upper-cased, space-trimmed text used to match descriptions; blank is NULL."""
    return F.upper(clean(c))


def title_case(c: Column | str) -> Column:
    """Title-case every run of letters and digits, keeping all other characters.

    NULL stays NULL, and the text is not trimmed.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_SEPARATOR), 0)
    cased = F.transform(
        pieces,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, _REST))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def tidy(c: Column | str) -> Column:
    """Trim spaces (blank becomes NULL), then title-case."""
    return title_case(clean(c))


def full_name(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """First, a space, middle, a space and last, each NULL part taken as empty.

    A missing middle name therefore leaves two spaces between first and last name,
    which is how the master system composes names.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (first, middle, last)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def full_name_single_space(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """The trimmed, non-blank name parts joined by single spaces; NULL when none remain."""
    return F.nullif(F.concat_ws(" ", clean(first), clean(middle), clean(last)), F.lit(""))
