"""Exact measures: cartons, millions of rupiah and rounded shares.

Sums are taken in decimal so they do not depend on row order or partitioning:
``amount`` is summed as decimal(18,2), and packs are summed weighted to a
common divisor (x6 for starter decks against 720 packs per carton), so one
exact division per group gives the carton count. Rounding is half-even
(``bround``) on the exact decimal, then the value is cast to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from niaga.config import DEFAULT, Settings
from niaga.functions.text import as_col



def million() -> Column:
    """One million as an exact decimal literal."""
    return F.lit(1_000_000).cast("decimal(7,0)")


def pack_weight(sku: Column | str, settings: Settings = DEFAULT) -> Column:
    """Weight of one pack in 1/carton_divisor cartons (an integer per SKU)."""
    div = settings.carton_divisor
    expr = None
    for name, size in settings.pack_sizes:
        cond = as_col(sku) == name
        expr = F.when(cond, F.lit(div // size)) if expr is None else expr.when(cond, F.lit(div // size))
    default = F.lit(div // settings.default_pack_size)
    return default if expr is None else expr.otherwise(default)


def carton_units(sku: Column | str, packs: Column | str, settings: Settings = DEFAULT) -> Column:
    """Packs as exact integer units of 1/carton_divisor cartons (decimal)."""
    return (as_col(packs).cast("decimal(20,2)") * pack_weight(sku, settings)).cast("decimal(22,2)")


def qty_mc(sku: Column | str, packs: Column | str, settings: Settings = DEFAULT) -> Column:
    """Cartons of one line as double: packs / 120 for starter decks, else / 720."""
    expr = None
    for name, size in settings.pack_sizes:
        cond = as_col(sku) == name
        val = as_col(packs).cast("double") / size
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    default = as_col(packs).cast("double") / settings.default_pack_size
    return default if expr is None else expr.otherwise(default)


def amount_million(amount: Column | str) -> Column:
    """Rupiah as double millions."""
    return (as_col(amount) / million()).cast("double")


def sum_units(sku: Column | str, packs: Column | str, settings: Settings = DEFAULT) -> Column:
    """Aggregate: exact sum of carton units."""
    return F.sum(carton_units(sku, packs, settings))


def sum_amount(amount: Column | str) -> Column:
    """Aggregate: exact sum of rupiah."""
    return F.sum(as_col(amount).cast("decimal(18,2)"))


def cartons_2(units_sum: Column | str, settings: Settings = DEFAULT) -> Column:
    """Exact carton-unit sum -> cartons rounded half-even to 2 decimals (decimal)."""
    div = F.lit(settings.carton_divisor).cast("decimal(10,0)")
    return F.bround(as_col(units_sum) / div, 2).cast("decimal(24,2)")


def millions_2(amount_sum: Column | str) -> Column:
    """Exact rupiah sum -> millions rounded half-even to 2 decimals (decimal)."""
    return F.bround(as_col(amount_sum) / million(), 2).cast("decimal(24,2)")


def round_2(x: Column | str) -> Column:
    """Half-even rounding to 2 decimals of a decimal value."""
    return F.bround(as_col(x), 2).cast("decimal(24,2)")


def percent_2(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half-even to 2 decimals; null when total is 0.

    Both inputs are decimals with 2 places; the quotient keeps 14 places
    before the final rounding, far finer than the smallest gap to a tie."""
    p = as_col(part).cast("decimal(20,2)")
    t = as_col(total).cast("decimal(20,2)")
    return F.bround(F.try_divide(p * F.lit(100), t), 2).cast("double")


def whole_half_even(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half-even to a whole number (exact for integer inputs)."""
    n = as_col(num).cast("decimal(30,0)")
    d = as_col(den).cast("decimal(20,0)")
    return F.bround(F.try_divide(n, d), 0)


def dbl(c: Column | str) -> Column:
    return as_col(c).cast("double")
