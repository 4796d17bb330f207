"""64-bit hashes of all tokens of many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SPACE, WORD, MARK = 0, 1, 2
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_VALUES = {fold: _values(fold) for fold in (False, True)}
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 18), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def token_hashes(texts: Sequence[str | None], *, fold_case: bool, marks_apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' tokens, one text after the other, and the number of tokens of each.

    Tokens lie between ASCII white space; with ``marks_apart`` runs of ASCII
    punctuation are tokens of their own.  ``fold_case`` takes A to Z as a to z.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    if not data:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    kind = np.where(_IS_SPACE, SPACE, np.where(_IS_WORD, WORD, MARK) if marks_apart else WORD).astype(np.uint8)[raw]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    begins = np.r_[0, edges]
    ends = np.r_[edges, len(raw)]
    token = kind[begins] != SPACE
    begins, ends = begins[token], ends[token]
    sums = np.r_[np.uint64(0), np.cumsum(_VALUES[fold_case][raw] * _power(BASE, len(raw)))]
    hashes = mix((sums[ends] - sums[begins]) * _power(INVERSE, len(raw))[begins])
    text_ends = np.cumsum([len(d) + 1 for d in data])
    return hashes, np.diff(np.r_[0, np.searchsorted(begins, text_ends)])


def in_groups(texts: Sequence[str | None], chars: int = 1 << 18) -> list[slice]:
    """Slices of ``texts`` of about so many characters, or a single longer text."""
    groups, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            groups.append(slice(start, i + 1))
            start, size = i + 1, 0
    return [*groups, slice(start, len(texts))] if start < len(texts) else groups
