"""Exact 64-bit arithmetic that fails on overflow whatever the session's ANSI setting.

Spark's ``try_*`` functions return null on overflow; these wrappers turn that null into an
error, so a wrapped-around result can never be returned as a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_add(a: Column, b: Column) -> Column:
    r = F.try_add(a, b)
    return F.when(r.isNull() & a.isNotNull() & b.isNotNull(), F.raise_error(
        F.lit("64-bit overflow in addition"))).otherwise(r)


def exact_multiply(a: Column, b: Column) -> Column:
    r = F.try_multiply(a, b)
    return F.when(r.isNull() & a.isNotNull() & b.isNotNull(), F.raise_error(
        F.lit("64-bit overflow in multiplication"))).otherwise(r)


def wide(c: Column | str) -> Column:
    """A 64-bit integer as a decimal, so that sums of a few of them cannot overflow."""
    return _col(c).cast("decimal(20,0)")


def narrow(total: Column, what: str = "sum") -> Column:
    """A decimal as a 64-bit integer; an error if it does not fit."""
    low, high = (F.lit(str(n)).cast("decimal(20,0)") for n in (-(2**63), 2**63 - 1))
    return F.when(
        ~total.between(low, high), F.raise_error(F.lit(f"64-bit overflow in {what}"))
    ).otherwise(total.cast("bigint"))


def wide_sum(c: Column | str) -> Column:
    """Sum as an aggregate that stays a decimal, for partial sums that are added up later."""
    return F.sum(_col(c).cast("decimal(28,0)"))


def exact_sum(c: Column | str) -> Column:
    """Sum as an aggregate; null over no values, an error if the total does not fit 64 bits.

    Partial sums may exceed 64 bits, so the outcome does not depend on how rows are partitioned.
    """
    return narrow(wide_sum(c))
