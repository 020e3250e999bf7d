"""Column expressions for the positional text records the logs carry.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Regular expressions use ``\\A`` and ``\\z`` rather than ``^`` and ``$``: Java's ``$`` also
matches before a final ``\\r`` or ``\\n``, which would let ``"5\\r"`` pass as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII decimal digits, the whole text and nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent. Words such as nan or inf do not match.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only; tabs and carriage returns stay (Spark's ``rtrim``)."""
    return F.rtrim(_col(c))


def split_fields(c: Column | str) -> Column:
    """Split at every single space after trailing spaces are removed; empty fields count."""
    return F.split(strip_trailing_spaces(c), " ", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def int64_or_null(c: Column | str) -> Column:
    """The text as a 64-bit integer when it is an optionally signed base-10 integer that fits."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def int32_or_null(c: Column | str) -> Column:
    """The text as a 32-bit integer when it is an optionally signed base-10 integer that fits."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def finite_double_or_null(c: Column | str) -> Column:
    """The text as a double when it is a finite decimal number (exponent form allowed)."""
    c = _col(c)
    d = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    # Huge exponents parse as infinity; only finite values are numbers here.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def keep_rows(df, flag: str, keep: bool = True):
    """Rows of ``df`` whose boolean column ``flag`` is ``keep``, with ``flag`` dropped.

    A plain ``where`` on a parsed column is pushed below the projection that parses, so the
    optimizer would split and match each line once for the filter and again for the columns.
    Unpacking an array that only wanted rows have keeps the parse to one evaluation per row, and
    leaves all of it in generated code, which a lambda over the array would not.
    """
    cols = [c for c in df.columns if c != flag]
    wanted = F.col(flag) if keep else ~F.col(flag)
    return df.select(F.inline(F.when(wanted, F.array(F.struct(*[F.col(c) for c in cols])))))
