"""Numeric column functions: NaN and infinity handling, exact money sums,
cent rounding with halves to even, and NaN scrubbing of nested columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as decimal(38, 10): exact and independent of summation
# order, so a strict comparison with a threshold gives the same answer on
# every run and partitioning.
MONEY = T.DecimalType(38, 10)


def finite_or_null(c: Column) -> Column:
    """NaN and +/-infinity become null; finite values and null pass."""
    return F.when(
        F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))), F.lit(None)
    ).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null (infinity is kept)."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def zero_if_missing(c: Column) -> Column:
    """Null, NaN and infinity as 0.0."""
    return F.coalesce(finite_or_null(c), F.lit(0.0))


def money(c: Column) -> Column:
    """Exact decimal form of a double amount (missing and non-finite as null)."""
    return finite_or_null(c).cast(MONEY)


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column; null when no value is known."""
    return F.sum(money(c)).cast(T.DoubleType())


def sum0(c: Column) -> Column:
    """Exact sum with null, NaN and infinite values skipped; 0.0 when none remain."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Scale, round to the nearest integer with halves to even, and scale back
    (so 1.015 gives 1.01, as binary floating point holds it)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when either is null or NaN or den is 0."""
    return F.try_divide(nan_to_null(num), nan_to_null(den))


def _scrub(expr: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return zero_if_missing(expr)
    if isinstance(dtype, T.StructType):
        fields = [_scrub(expr.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(expr.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(expr, lambda x: _scrub(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(expr, lambda _k, v: _scrub(v, dtype.valueType))
    return expr


def sanitize_numbers(df):
    """Every double, at any nesting depth, that is NaN, infinite or null becomes
    0.0; null arrays and structs stay null; other types pass unchanged."""
    return df.select(*[_scrub(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
