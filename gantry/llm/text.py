"""Text normalisation shared by the corpus operators."""

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


class Kept(dict):
    """Computes missing values and keeps up to ``most`` of them."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


def lower_ascii(text: str | Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on a locale; null counts as empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


_ALNUM = (string.ascii_letters + string.digits).encode()
_WORD_BYTES = bytes(b if b > 127 or b in _ALNUM else 32 for b in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, lower-cased in A-Z, in UTF-8."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def hash_word(word: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
