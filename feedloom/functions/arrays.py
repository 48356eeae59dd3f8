"""Array expressions and large literals."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    concat,
    concat_ws,
    crc32,
    from_json,
    lit,
    size,
    sqrt,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark re-evaluates an expression wherever it appears, so one that is used inside
    the lambda of ``transform`` or ``filter`` would run once per array element.
    """
    return transform(array(value), body)[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict of any size as a single literal of type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``mapping``, returning null for unknown keys.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets by
    the CRC32 of the key. This makes the lookup cost independent of the number of keys.
    """
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = typed_literal(buckets, f"array<map<string,{value_type}>>")
    return lambda key: hash_table[(crc32(key) % len(buckets)).cast("int")][key]


def ngrams(words: Column, lengths: Iterable[int]) -> Column:
    """Return the space-joined word n-grams for each ``n`` in ``lengths``, in that order."""

    def build_ngrams(tokens: Column, n: int) -> Column:
        def join_tokens(last_token: Column, start: Column) -> Column:
            return concat_ws(
                " ",
                tokens[start],
                *[tokens[start + offset] for offset in range(1, n - 1)],
                last_token,
            )

        return (
            tokens
            if n == 1
            else transform(F.slice(tokens, n, size(tokens)), join_tokens)
        )

    return let(
        words, lambda tokens: concat(*[build_ngrams(tokens, n) for n in lengths])
    )


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return let(
        items,
        lambda arr: when(size(arr) > count, F.slice(arr, -count, count)).otherwise(arr),
    )


def pad_right(items: Column, length: int, pad_value: Column) -> Column:
    """Right-pad or truncate an array to exactly ``length`` elements."""
    return F.slice(concat(items, array_repeat(pad_value, length)), 1, length)


def total(numbers: Column) -> Column:
    """Sum an array's elements in double precision."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def unit(vector: Column) -> Column:
    """L2-normalize a vector. Its elements must be finite and not all zero."""
    l2_norm = sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )
    return let(l2_norm, lambda norm: transform(vector, lambda x: x / norm))


def argmax(numbers: Column) -> Column:
    """Return the zero-based index of the largest element; ties resolve to the first occurrence."""
    return let(numbers, lambda arr: array_position(arr, array_max(arr)) - 1).cast("int")
