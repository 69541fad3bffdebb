"""Catalog rules: genre from the list name, price fallback and popularity scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre of a bestseller list, from its lower-cased name: the first rule whose
# any substring occurs wins; lists matching no rule are Fiction.
GENRE_RULES = [
    (("science-fiction",), "Sci-Fi"),
    (("nonfiction", "business", "advice"), "Non-Fiction"),
    (("fiction",), "Fiction"),
    (("children", "picture"), "Children"),
]
DEFAULT_GENRE = "Fiction"

# Fallback price band per genre, in dollars (low, high). A list entry without a
# usable price gets a price in its genre's band.
PRICE_BANDS = {
    "Fiction": (24.99, 32.99),
    "Non-Fiction": (24.99, 34.99),
    "Children": (6.99, 12.99),
    "Sci-Fi": (14.99, 22.99),
}

# Popularity constants of a fresh list entry.
BASE_POPULARITY_START = 40.0
BASE_POPULARITY_FLOOR = 5.0
WEEKS_PER_POINT = 4.0
REAL_WORLD_CAP = 100.0


def map_genre(list_name: Column) -> Column:
    """Map a bestseller list name to a store genre."""
    name = F.lower(list_name)
    expr = None
    for needles, genre in GENRE_RULES:
        cond = None
        for needle in needles:
            hit = name.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(genre)) if expr is None else expr.when(cond, F.lit(genre))
    return expr.otherwise(F.lit(DEFAULT_GENRE))


def _cents(dollars: float) -> int:
    return int(round(dollars * 100))


def fallback_price(genre: Column, isbn: Column) -> Column:
    """A repeatable price inside the genre's band, derived from the ISBN.

    ``low + h mod (high - low + 1)`` cents, where ``h`` is the number written by
    the first eight hex digits of ``md5(isbn)``. The same ISBN always gets the
    same price, so reloading a list changes nothing.
    """
    h = F.conv(F.substring(F.md5(isbn), 1, 8), 16, 10).cast("bigint")
    low_expr = None
    span_expr = None
    for name, (low, high) in PRICE_BANDS.items():
        cond = genre == F.lit(name)
        lo, span = F.lit(_cents(low)), F.lit(_cents(high) - _cents(low) + 1)
        low_expr = F.when(cond, lo) if low_expr is None else low_expr.when(cond, lo)
        span_expr = F.when(cond, span) if span_expr is None else span_expr.when(cond, span)
    return (low_expr + F.pmod(h, span_expr)) / F.lit(100.0)


PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def resolve_price(price_text: Column, genre: Column, isbn: Column) -> Column:
    """The listed price when it is a finite, non-zero number, else the fallback price."""
    listed = F.when(price_text.rlike(PLAIN_NUMBER), price_text.try_cast("double"))
    usable = listed.isNotNull() & (listed != F.lit(0.0)) & (F.abs(listed) != F.lit(float("inf")))
    return F.when(usable, listed).otherwise(fallback_price(genre, isbn))


def base_popularity(rank: Column) -> Column:
    """``max(5, 40 - rank)``; a missing rank counts as 0."""
    return F.greatest(F.lit(BASE_POPULARITY_FLOOR),
                      F.lit(BASE_POPULARITY_START) - F.coalesce(rank, F.lit(0)).cast("double"))


def real_world_popularity(weeks_on_list: Column) -> Column:
    """``min(weeks / 4, 100)``; missing weeks count as 0."""
    return F.least(F.coalesce(weeks_on_list, F.lit(0)).cast("double") / F.lit(WEEKS_PER_POINT),
                   F.lit(REAL_WORLD_CAP))
