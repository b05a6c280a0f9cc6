"""A keyed pseudorandom permutation of ``0 .. n - 1``, as a column expression.

Uses a Feistel network over a nearly square grid, with cycle walking for out-of-range values. See
Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

_FEISTEL_ROUNDS = 6


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` to its position in the permutation of ``0 .. n - 1`` determined by ``key``."""
    height = ceil(sqrt(n))
    width = int_div(n + height - 1, height)

    def apply_round(value: Column, round_no: Column) -> Column:
        left, right = int_div(value, width), value % width
        return (
            right * height
            + (left + pmod(xxhash64(key, round_no, right), height)) % height
        )

    def encrypt(value: Column) -> Column:
        return aggregate(lit(list(range(_FEISTEL_ROUNDS))), value, apply_round)

    def encrypt_if_out_of_range(value: Column, _: Column) -> Column:
        return when(value < n, value).otherwise(encrypt(value))

    # Cycle walking never revisits an out-of-range value, so their count (< sqrt(n)) bounds the loop.
    def cycle_walk(value: Column) -> Column:
        out_of_range = sequence(n, height * width - 1)
        return when(value < n, value).otherwise(
            aggregate(out_of_range, value, encrypt_if_out_of_range)
        )

    return transform(array(encrypt(index.cast("long"))), cycle_walk)[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient. Unlike ``/``, this is exact for all longs."""
    return call_function("div", dividend, lit(divisor))
