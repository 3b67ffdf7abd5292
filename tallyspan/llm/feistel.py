"""Keyed permutations as column expressions.

A Feistel network alternately shifts one half of a value by a hash of the other half. Every round is invertible, so
the network is a permutation for any hash. See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspan.functions.binding import let

FEISTEL_ROUNDS = 10


def permute_digits(
    digits: Column, radices: Column, round_key: Callable[[Column, Column], Column]
) -> Column:
    """Apply a Feistel permutation to a mixed-radix array whose element ``i`` is in ``range(radices[i])``.

    The two halves are the even and odd positions. ``round_key(round_number, half)`` hashes the half that the round
    leaves unchanged.
    """

    def apply_round(state: Column, round_number: Column, moduli: Column) -> Column:
        def is_unchanged(i: Column) -> Column:
            return (i + round_number) % 2 == 0

        def shift_digits(key: Column) -> Column:
            return F.transform(
                state,
                lambda digit, i: F.when(is_unchanged(i), digit).otherwise(
                    (digit + F.pmod(F.xxhash64(key, i), moduli[i])) % moduli[i]
                ),
            )

        return let(
            round_key(round_number, F.filter(state, lambda _, i: is_unchanged(i))),
            shift_digits,
        )

    round_numbers = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
    initial_state = digits.cast("array<long>")
    return let(
        radices,
        lambda moduli: F.aggregate(
            round_numbers, initial_state, lambda state, n: apply_round(state, n, moduli)
        ),
    )


def permute_range(value: Column, size: int, seed: int) -> Column:
    """Map ``value`` through a seeded permutation of ``range(size)``.

    The network permutes the smallest near-square grid that covers the range. Out-of-range results are permuted again
    until they are in range (cycle walking). No padding cell is visited twice, so their count bounds the iterations.
    """
    width = math.isqrt(max(size, 1) - 1) + 1
    height = -(-max(size, 1) // width)
    n_padding = width * height - size

    def permute_cell(cell: Column) -> Column:
        halves = F.array(integer_divide(cell, width), cell % width)
        permuted = permute_digits(
            halves,
            F.lit([height, width]),
            lambda n, half: F.xxhash64(F.lit(seed), n, half),
        )
        return let(permuted, lambda pair: pair[0] * width + pair[1])

    def cycle_walk(start_cell: Column) -> Column:
        iterations = F.array_repeat(F.lit(0), n_padding)
        return F.aggregate(
            iterations,
            start_cell,
            lambda cell, _: F.when(cell < size, cell).otherwise(permute_cell(cell)),
        )

    return let(
        permute_cell(value),
        lambda cell: F.when(cell < size, cell).otherwise(cycle_walk(cell)),
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))
