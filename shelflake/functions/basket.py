"""Basket arithmetic over the ``items`` array of an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cent arithmetic: prices are taken to the nearest cent as decimals, so the
# recomputed total does not depend on floating-point summation order. Amounts beyond
# this range, where cents no longer exist in a double, are compared as doubles.
_CENTS = "decimal(28,2)"
_TOTAL = "decimal(38,2)"


def basket_units(items: Column) -> Column:
    """Sum of the items' non-null quantities: 0 for an empty basket, null for a null one."""
    return F.aggregate(items, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x["quantity"].cast("bigint"), F.lit(0).cast("bigint")))


def to_cents(amount: Column) -> Column:
    """A money amount taken to the nearest cent, as an exact decimal (null if out of range)."""
    return F.round(amount, 2).try_cast(_CENTS)


def basket_total_exact(items: Column) -> Column:
    """``sum(round(price, 2) * max(quantity, 0))`` as an exact decimal; 0 for an empty basket, null if out of range."""
    return F.aggregate(items, F.lit(0).cast(_TOTAL), lambda acc, x: F.try_add(
        acc, F.try_multiply(to_cents(x["price"]), F.greatest(x["quantity"], F.lit(0)))).try_cast(_TOTAL))


def basket_total(items: Column) -> Column:
    """The basket total recomputed from the items, as a double."""
    rounded = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.round(x["price"], 2) * F.greatest(x["quantity"], F.lit(0)))
    return F.coalesce(basket_total_exact(items).cast("double"), rounded)


def total_differs(items: Column, total_amount: Column) -> Column:
    """Whether a stated total, to the nearest cent, is not the recomputed one, however large they are."""
    return F.coalesce(to_cents(total_amount) != basket_total_exact(items),
                      F.round(total_amount, 2) != basket_total(items))


def basket_is_checkable(items: Column, total_amount: Column) -> Column:
    """A stated total can be checked when it and every item's price and quantity are present."""
    complete = F.forall(items, lambda x: x.isNotNull() & x["price"].isNotNull() & x["quantity"].isNotNull())
    return total_amount.isNotNull() & items.isNotNull() & F.coalesce(complete, F.lit(False))
