"""Keyed permutation of an arbitrary integer range, using a Feistel network with cycle walking (Black and Rogaway)."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher that defines one permutation per key, tweak and bound. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, bound: int, tweak: str) -> int:
        """Permute an integer in [0, bound), cycle walking over a perfect-square domain until the result is in range."""
        modulus = math.isqrt(bound - 1) + 1
        subkey = hmac.digest(self.key, f"{tweak}:{bound}".encode(), "sha256")

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(f"{round_idx}:{half}".encode(), key=subkey).digest()
            )

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_idx in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < bound:
                return value

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values jointly as one mixed-radix integer, keeping each within its own domain."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(encoded, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, idx = divmod(encoded, len(domain))
            permuted.append(domain[idx])
        return permuted[::-1]
