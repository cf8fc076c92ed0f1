"""An alternating Feistel network as a Spark expression, for keyed permutation of arrays of bounded integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import let

_N_ROUNDS = 10


def make_symbol(value: Column, low: Column | int, radix: Column | int) -> Column:
    """Encode ``value`` as a symbol in the range ``[low, low + radix)``. A symbol with radix 1 never changes."""
    low = F.lit(low).cast("int")
    radix = F.lit(radix).cast("int")
    return F.struct(
        (value.cast("int") - low).alias("digit"), low.alias("low"), radix.alias("radix")
    )


def permute(symbols: Column, key: Column, *, backwards: bool = False) -> Column:
    """Apply the keyed permutation to ``symbols``, or its inverse if ``backwards`` is set, and return the values.

    Even and odd positions form the two halves. Each round shifts every symbol in one half, modulo its radix, by an
    offset derived from the key and the other half using SHA-256. The inverse subtracts the offsets in reverse order.
    """

    def apply_round(digits: Column, round_idx: Column) -> Column:
        other_half = F.filter(digits, lambda _, i: (i + round_idx) % 2 == 1).cast(
            "array<string>"
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", seed, index), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = F.pmod(
                digit - shift if backwards else digit + shift, symbols[index]["radix"]
            ).cast("int")
            return F.when((index + round_idx) % 2 == 0, shifted).otherwise(digit)

        seed = F.sha2(F.concat_ws(":", key, round_idx, F.size(digits), other_half), 256)
        return let(
            seed,
            lambda bound_seed: F.transform(
                digits, lambda digit, i: shift_digit(bound_seed, digit, i)
            ),
        )

    first_round, last_round = (_N_ROUNDS - 1, 0) if backwards else (0, _N_ROUNDS - 1)
    digits = F.aggregate(
        F.sequence(F.lit(first_round), F.lit(last_round)), symbols["digit"], apply_round
    )
    return F.zip_with(digits, symbols["low"], lambda digit, low: digit + low)
