"""Vectorised word hashing over Arrow text columns.

Texts stay in Arrow's buffer of UTF-8 bytes.  A table of 256 codes lower-cases
letters and marks breaks, and a polynomial hash gives all words of a block
their 64-bit value in a few numpy passes.  Work goes block by block, so memory
stays a small multiple of the texts, however long one of them is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _alphabet() -> np.ndarray:
    """Codes of bytes: 0 for breaks, small letters for capitals, else the byte itself."""
    code = np.arange(256, dtype=np.uint8)
    code[:0x30] = code[0x3A:0x61] = code[0x7B:0x80] = 0
    code[0x41:0x5B] = np.arange(0x61, 0x7B)
    return code


ALPHABET = _alphabet()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 positions where texts start and end; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if n <= len(_UP):
        return _UP[:n], _DOWN[:n]
    steps = np.full((2, n), [[BASE], [_INVERSE]])
    steps[:, 0] = 1
    up, down = np.multiply.accumulate(steps, axis=1)
    return up, down


_UP = _DOWN = np.zeros(0, np.uint64)
_UP, _DOWN = powers(BLOCK)


def text_chunks(texts: pa.Array, size: int = 1 << 20):
    """Slices of a text column of about ``size`` bytes, so that memory doesn't grow with a batch."""
    at = text_bytes(texts)[1]
    done = 0
    while done < len(texts):
        upto = max(done + 1, int(np.searchsorted(at, at[done] + size, "right")) - 1)
        yield texts.slice(done, upto - done)
        done = upto


@dataclass
class Words:
    """``hashes`` of all words in order; the words of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def hash_words(texts: pa.Array, cut: int | None = None) -> Words:
    """Hash the words of every text: runs of digits, letters and non-ASCII signs, A-Z lower-cased.

    With ``cut``, only the first ``cut`` bytes of each word count.
    """
    raw, at = text_bytes(texts)
    code = ALPHABET[raw]
    inside = np.zeros(len(code) + 2, bool)
    inside[1:-1] = code > 0
    edge = np.zeros(len(code) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    until = end if cut is None else np.minimum(end, start + cut)
    hashes = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        origin = start[done]
        upto = max(done + 1, int(np.searchsorted(end, origin + BLOCK, "right")))
        size = int(end[upto - 1] - origin)
        up, down = powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[code[origin:origin + size]] * up[:size], out=sums[1:])
        a = start[done:upto] - origin
        hashes[done:upto] = (sums[until[done:upto] - origin] - sums[a]) * down[a]
        done = upto
    return Words(scramble(hashes), np.searchsorted(start, at))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of all windows of ``size`` words over the whole array."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * BASE + hashes[k:k + n]
    return scramble(out)
