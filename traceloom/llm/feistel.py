"""A Feistel network over mixed-radix numerals, implemented as a Spark SQL expression.

Digits are split into two halves by even and odd position. Each round adds a keyed hash of one half
to the other half, digit by digit and modulo each radix. Subtracting the same offsets inverts a
round, so the network is a bijection on the numerals with the given radices.
"""

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from traceloom.llm.columns import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by a secret `key`. Set `inverse` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def __call__(self, digits: Column, radices: Column, domain: str | Column) -> Column:
        """Encrypt or decrypt `digits`, each below its radix, with a separate permutation per `domain`."""
        key_hash = F.lit(sha256(self.key.encode()).hexdigest())
        rounds = list(range(ROUNDS))[:: -1 if self.inverse else 1]

        def apply_rounds(numeral: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, position: (position + round_idx) % 2 == 1
                )
                message = [
                    key_hash,
                    numeral["domain"],
                    F.size(state),
                    round_idx,
                    F.to_json(fixed_half),
                ]
                return let(
                    F.sha2(F.concat_ws("|", *message), 256),
                    lambda digest: self._shift(
                        state, numeral["radices"], round_idx, digest
                    ),
                )

            return F.aggregate(F.lit(rounds), numeral["digits"], apply_round)

        inputs = {
            "digits": digits.cast("array<int>"),
            "radices": radices,
            "domain": F.lit(domain),
        }
        return let(
            F.struct(*(column.alias(name) for name, column in inputs.items())),
            apply_rounds,
        )

    def _shift(
        self, state: Column, radices: Column, round_idx: Column, digest: Column
    ) -> Column:
        def shift_digit(digit: Column, position: Column) -> Column:
            offset = F.pmod(F.xxhash64(digest, position), radices[position])
            shifted = F.pmod(
                digit - offset if self.inverse else digit + offset, radices[position]
            )
            return F.when(
                (position + round_idx) % 2 == 0, shifted.cast("int")
            ).otherwise(digit)

        return F.transform(state, shift_digit)
