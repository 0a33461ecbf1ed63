"""Keyed permutations of arbitrary integer ranges."""

import hashlib
from collections.abc import Sequence
from math import isqrt, prod

_ROUNDS = 10


class FeistelCipher:
    """A secret-keyed permutation that maps each integer to a different one in its range.

    A Feistel network shuffles the range, and each value maps to its successor in the shuffled
    order. With ``reverse`` it maps to its predecessor, which inverts the permutation. Each
    combination of ``tweak`` and domain size has its own order.
    """

    def __init__(self, key: bytes, *, reverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if reverse else 1

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(domain_size)``."""
        position = self._shuffle(value, domain_size, tweak, forward=True)
        return self._shuffle(
            (position + self._step) % domain_size, domain_size, tweak, forward=False
        )

    def permute_choices(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a mixed-radix number, with one alphabet per position."""
        encoded = 0
        for value, alphabet in zip(values, alphabets):
            encoded = encoded * len(alphabet) + alphabet.index(value)
        encoded = self.permute(encoded, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            encoded, digit = divmod(encoded, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _shuffle(
        self, value: int, domain_size: int, tweak: str, *, forward: bool
    ) -> int:
        """Run the network on the smallest enclosing square domain, cycle-walking until in range."""
        modulus = isqrt(domain_size - 1) + 1
        prefix = self._key + f"{tweak}\0{domain_size}\0".encode()
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            hasher = hashlib.shake_256(prefix + f"{round_index}\0{half}".encode())
            return int.from_bytes(hasher.digest(digest_size), "big")

        while True:
            left, right = divmod(value, modulus)
            for i in range(_ROUNDS):
                if forward:
                    left, right = right, (left + round_function(i, right)) % modulus
                else:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - i, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < domain_size:
                return value
