"""Exact sums of squares as a column expression.

``square_sum_below(n)`` is the sum of i*i over 0 <= i < n, written in closed
form (n-1)n(2n-1)/6.  The division is done on the factors first (one of n-1
and n is even, one of n-1, n and 2n-1 is a multiple of 3), so every step is
exact integer arithmetic.  The product is taken in decimal(38,0) with
``try_multiply``: a total needing more than 38 digits becomes null instead of
failing the job or being rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,0)"

# Above 2**62 the factor 2n-1 no longer fits a bigint; totals there have far
# more than 38 digits, so they are null without any arithmetic.
_FACTOR_LIMIT = 1 << 62


def square_sum_below(n: Column | str) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    a = n - 1
    b = n
    c = 2 * n - 1
    a_even = (a % 2) == 0
    a2 = F.when(a_even, F.floor(a / 2).cast("bigint")).otherwise(a)
    b2 = F.when(a_even, b).otherwise(F.floor(b / 2).cast("bigint"))
    a3 = F.when(a2 % 3 == 0, F.floor(a2 / 3).cast("bigint")).otherwise(a2)
    b3 = F.when((a2 % 3 != 0) & (b2 % 3 == 0), F.floor(b2 / 3).cast("bigint")).otherwise(b2)
    c3 = F.when((a2 % 3 != 0) & (b2 % 3 != 0), F.floor(c / 3).cast("bigint")).otherwise(c)
    product = F.try_multiply(F.try_multiply(a3.cast(TOTAL_TYPE), b3.cast(TOTAL_TYPE)), c3.cast(TOTAL_TYPE))
    return (
        F.when(n.isNull(), F.lit(None).cast(TOTAL_TYPE))
        .when(n <= 0, F.lit(0).cast(TOTAL_TYPE))
        .when(n >= F.lit(_FACTOR_LIMIT), F.lit(None).cast(TOTAL_TYPE))
        .otherwise(product)
    )
