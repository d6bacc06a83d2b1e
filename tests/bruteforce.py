"""Plain-Python versions of tokenizing, bucketing and scoring, used only to
check the Spark jobs row by row on small tables."""

from __future__ import annotations

import math
import re

_SEP = re.compile(r"[ \t\n\x0b\f\r]")
_MASK = 0xFFFFFFFF


def tokens(text: str | None) -> list[str]:
    text = (text or "").lower()
    if text == "":
        return [""]
    parts = _SEP.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & _MASK


def _mix_k1(k1):
    k1 = (k1 * 0xCC9E2D51) & _MASK
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & _MASK


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & _MASK


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & _MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & _MASK
    h1 ^= h1 >> 16
    return h1


def murmur3(data: bytes, seed: int = 42, legacy: bool = False) -> int:
    h1 = seed & _MASK
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    if legacy:
        for b in data[aligned:]:
            signed = b - 256 if b >= 128 else b
            h1 = _mix_h1(h1, _mix_k1(signed & _MASK))
    else:
        k1 = 0
        for shift, b in enumerate(data[aligned:]):
            k1 ^= b << (8 * shift)
        h1 ^= _mix_k1(k1)
    h = _fmix(h1, len(data))
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, variant: str, n: int = 3000) -> int:
    return murmur3(token.encode("utf-8"), legacy=(variant == "legacy")) % n


def margin(text: str | None, weights: list[float], intercept: float, variant: str) -> float:
    return intercept + sum(weights[bucket(t, variant, len(weights))] for t in tokens(text))


def p1(m: float) -> float:
    return 1.0 / (1.0 + math.exp(-m))
