"""Text cleaning for catalog titles and authors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a string: (?U) makes \s match every Unicode
# white-space character (tabs, newlines, NBSP, ideographic space...), and the
# information separators U+001C..U+001F are stripped too, as Python's
# str.strip() does.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Runs of cased letters (upper, lower or title case) and runs of anything else.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS = f"([{_CASED}]+|[^{_CASED}]+)"
_CASED_RUN = f"^[{_CASED}]"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_text(col: Column) -> Column:
    """A null becomes the empty string, then edge white space is removed."""
    return strip_edges(F.coalesce(col, F.lit("")))


def is_all_upper(col: Column) -> Column:
    """True when the text has a cased letter and no lower-case one."""
    return (col == F.upper(col)) & (col != F.lower(col))


def title_case(col: Column) -> Column:
    """Capitalise every run of cased letters and lower-case the rest of the run.

    A letter is upper-cased when the character before it is not a cased letter,
    so ``DON'T`` becomes ``Don'T`` and ``2ND`` becomes ``2Nd``.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)

    def capitalise(run):
        # Lower-case the whole run so context rules apply (a final sigma
        # becomes ς), then put the upper-cased first letter back in front.
        first = F.substring(run, 1, 1)
        rest = F.substring(F.lower(run), F.length(F.lower(first)) + 1, 1 << 30)
        return F.concat(F.upper(first), rest)

    cased = F.transform(runs, lambda r: F.when(r.rlike(_CASED_RUN), capitalise(r)).otherwise(r))
    return F.array_join(cased, "")


def normalize_title(col: Column) -> Column:
    """Clean a title and title-case it only when it is written in capitals."""
    cleaned = clean_text(col)
    return F.when(is_all_upper(cleaned), title_case(cleaned)).otherwise(cleaned)
