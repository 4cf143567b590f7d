"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

This is an alternating Feistel network with symbol-wise addition (Bellare, Rogaway and Spies 2010). Each
round shifts either the even- or odd-indexed symbols by amounts that depend only on the key and the other
half. Every round is therefore invertible, so distinct inputs never collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array of symbols, each less than its radix, to another of the same format. `inverse` reverses it."""

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)
        seed = F.sha2(
            F.concat_ws(
                ",", key, round_index.cast("string"), fixed_half.cast("array<string>")
            ),
            256,
        )

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat(seed, index.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                symbol - shift if inverse else symbol + shift, F.get(radices, index)
            ).cast("int")
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(symbol)

        return let(
            seed,
            lambda seed: F.transform(
                state, lambda symbol, index: shift_symbol(seed, symbol, index)
            ),
        )

    rounds = list(range(ROUNDS))
    return F.aggregate(
        F.lit(rounds[::-1] if inverse else rounds),
        symbols.cast("array<int>"),
        apply_round,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
