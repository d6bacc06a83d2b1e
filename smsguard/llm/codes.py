"""64-bit codes of words and of runs of words, computed for a block of texts."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """Codes of all words, the number of words of each text, and the words.

    ``bytes.split`` cuts at exactly the six ASCII white-space characters.
    """
    words = [t.split() for t in texts]
    place: dict[bytes, int] = {}
    for one in words:
        place.update(dict.fromkeys(one, 0))
    codes = {w: xxhash.xxh3_64_intdigest(w) for w in place}
    sizes = np.array([len(one) for one in words], "int64")
    flat = np.fromiter((codes[w] for one in words for w in one), "uint64", int(sizes.sum()))
    return flat, sizes, words


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of a code over all bits."""
    codes = (codes ^ (codes >> np.uint64(31))) * MIX
    return codes ^ (codes >> np.uint64(29))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of each run of ``width`` codes; built from runs of half the length."""
    if len(codes) < width:
        return codes[:0]
    total, length, power = None, 0, FACTOR
    run, span = codes, 1
    while True:
        if width & span:
            if total is None:
                total, length = run, span
            else:
                n = len(codes) - length - span + 1
                total = total[:n] * power + run[length:length + n]
                length += span
        if span * 2 > width:
            return mixed(total)
        run = run[:-span] * power + run[span:]
        power = np.uint64(int(power) ** 2 % 2**64)
        span *= 2
