"""Words of many texts at once, as hashes in NumPy arrays.

A word is a run of bytes that a table of 256 flags marks as part of words;
characters beyond ASCII are several such bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Digits, letters in lower case and everything beyond ASCII.
ALPHANUMERIC = np.array([b > 127 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])
# Everything but ASCII white space.
NO_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
FIRST, SECOND = 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D  # odd numbers to hash words with


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(3)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    up, down = (np.full(size, x, np.uint64) for x in (base, pow(base, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: list[bytes], base: int = FIRST, part_of_word: np.ndarray = ALPHANUMERIC
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the index of the text it is in."""
    flat = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(part_of_word[flat].view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(base, 1 << max(20, len(flat).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((flat + np.uint64(1)) * up[:len(flat)], dtype=np.uint64)])
    bounds = 1 + np.cumsum([len(t) + 1 for t in texts])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(bounds, starts, "right")


def sequences(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``length`` words that lie in one text, and where they start."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    at = np.flatnonzero(owner[:count] == owner[length - 1:])
    return total[at], at


def rolled(words: np.ndarray, length: int, base: int = FIRST) -> np.ndarray:
    """Hashes of all sequences of ``length`` words, also those that reach into the next text.

    The effort does not depend on ``length``.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(base, 1 << max(20, len(words).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * up[:len(words)], dtype=np.uint64)])
    return mixed((sums[length:] - sums[:-length]) * down[:count])


def utf8(texts: pa.Array, lower: bool = False) -> list[bytes]:
    """The bytes of each text, none for a null; A to Z become lower case if asked."""
    found = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    return [t.lower() for t in found] if lower else found


def batches_of(batches: Iterator[pa.RecordBatch], text: int, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text is alone in its batch."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        # A long text starts a batch of its own, and the next one starts another.
        cuts = np.flatnonzero((np.diff(ends // size) > 0) | (lengths[1:] > size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
