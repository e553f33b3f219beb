"""Complex-number column expressions.

A complex value is a ``struct<re: double, im: double>`` column.  Every helper
returns a plain Spark ``Column`` built from JVM-side expressions, so the
arithmetic stays inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPLEX = T.StructType(
    [T.StructField("re", T.DoubleType()), T.StructField("im", T.DoubleType())]
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def cplx(re, im) -> Column:
    """Build a complex struct from a real and an imaginary column."""
    return F.struct(_c(re).cast("double").alias("re"), _c(im).cast("double").alias("im"))


def re(x) -> Column:
    return _c(x).getField("re")


def im(x) -> Column:
    return _c(x).getField("im")


def c_add(x, y) -> Column:
    return cplx(re(x) + re(y), im(x) + im(y))


def c_sub(x, y) -> Column:
    return cplx(re(x) - re(y), im(x) - im(y))


def c_conj(x) -> Column:
    return cplx(re(x), -im(x))


def c_mul(x, y) -> Column:
    return cplx(re(x) * re(y) - im(x) * im(y), re(x) * im(y) + im(x) * re(y))


def c_mul_conj(x, y) -> Column:
    """x * conj(y): the complex power of voltage x and current y."""
    return cplx(re(x) * re(y) + im(x) * im(y), im(x) * re(y) - re(x) * im(y))


def c_abs(x) -> Column:
    """Modulus sqrt(re^2 + im^2)."""
    return F.sqrt(re(x) * re(x) + im(x) * im(x))


def c_div_real(x, r) -> Column:
    """Divide both parts by a real number; parts are null when it is 0."""
    r = _c(r)
    return cplx(F.try_divide(re(x), r), F.try_divide(im(x), r))


def c_sum(cols) -> Column:
    """Sum of several complex columns."""
    return reduce(c_add, [_c(c) for c in cols])


def arr_add(a, b) -> Column:
    """Element-wise complex sum of two arrays, truncated to the shorter one."""
    a, b = _c(a), _c(b)
    n = F.least(F.size(a), F.size(b))
    return F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), c_add)


def arr_div_real(a, r) -> Column:
    """Divide every complex element of an array by a real number."""
    return F.transform(_c(a), lambda x: c_div_real(x, r))


def reciprocal(x, eps: float = 0.01) -> Column:
    """Reciprocal similarity 1 / (x + eps); null when the denominator is 0."""
    return F.try_divide(F.lit(1.0), _c(x) + F.lit(eps))
