"""Double-precision vector arithmetic on array columns.

Each function takes a column name and unrolls the arithmetic into one term per dimension. Spark generates
code for such expressions, whereas it interprets ``transform`` and ``aggregate`` element by element.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
)


def _element_exprs(column: str, dimensions: int) -> list[str]:
    return [f"double(get(`{column}`, {index}))" for index in range(dimensions)]


def _pairwise_sum_expr(terms: Sequence[str]) -> str:
    """Build a pairwise sum, which keeps the expression tree shallow for any number of terms."""
    mid = len(terms) // 2
    return (
        f"({_pairwise_sum_expr(terms[:mid])} + {_pairwise_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )


def norm(column: str, dimensions: int) -> Column:
    """Return the Euclidean (L2) norm, or null if any element is null or missing."""
    return sqrt(
        expr(
            _pairwise_sum_expr(
                [f"pow({element}, 2)" for element in _element_exprs(column, dimensions)]
            )
        )
    )


def is_valid_vector(column: str, dimensions: int) -> Column:
    """Check that the vector has the expected size, contains only finite values and is nonzero."""
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max(column)), F.abs(array_min(column)))
    is_complete = (size(column) == dimensions) & get(sort_array(column), 0).isNotNull()
    return is_complete & (max_abs > 0) & (max_abs < math.inf)


def cosine_similarity_to(column: str, target: Sequence[float] | None) -> Column:
    """Return the cosine similarity to a constant vector, or null if either vector is null or all zeros."""
    if not target or not any(target):
        return lit(None).cast("double")
    products = [
        f"{element} * {weight!r}D"
        for element, weight in zip(_element_exprs(column, len(target)), target)
    ]
    return try_divide(
        expr(_pairwise_sum_expr(products)),
        norm(column, len(target)) * math.hypot(*target),
    )


def mean_vector(column: str, dimensions: int) -> Column:
    """Aggregate a group's non-null vectors into their element-wise mean, or a zero vector if there are none.

    The sums are partially aggregated before the shuffle and share a single count.
    """
    means = [
        f"coalesce(sum({element}) / count(`{column}`), 0)"
        for element in _element_exprs(column, dimensions)
    ]
    return expr(f"array({', '.join(means)})")
