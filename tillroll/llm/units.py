"""Text cut into words or token units, each worked out once and then looked up.

Corpus text repeats its words, so tokenizers, hashes and counters run on the
distinct units a worker meets; whole texts are put together from the stored
results with array operations. What is kept between batches is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import regex

#: Split pattern of the byte-level tokenizers.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PRE_TOKENS = regex.compile(PRE_TOKENS)
_WHITE_RUN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def spaced(text: str) -> str:
    """The text with tab, newline, vertical tab, form feed and return as spaces."""
    for white in "\t\n\x0b\x0c\r":
        text = text.replace(white, " ")
    return text


def words(text: str) -> list[str]:
    """Runs of characters other than space and the five ASCII white-space controls."""
    return [word for word in spaced(text).split(" ") if word]


def slices(text: str, size: int = 1 << 21) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each but the first
    starting at a single space between two words."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def byte_units(text: str) -> list[str | tuple[str]]:
    """Units that byte-level tokenizers treat independently of each other.

    A string stands for itself after a space, or for itself if it starts with
    a newline; a one-element tuple holds its exact text. Texts with runs of
    white space, where a run is shared between units, are cut by the
    tokenizer's own split pattern."""
    if _WHITE_RUN.search(text):
        return [(unit,) for unit in _PRE_TOKENS.findall(text)]
    units: list = text.replace("\n", " \n").split(" ")
    units[0] = (units[0],)
    return units


def unit_text(unit: str | tuple[str]) -> str:
    if isinstance(unit, tuple):
        return unit[0]
    return unit if unit.startswith("\n") else " " + unit


class _Places(dict):
    def __missing__(self, unit):
        place = self[unit] = len(self)
        return place


def _roomy(values: np.ndarray, size: int) -> np.ndarray:
    """The array with room for ``size`` values; it at least doubles when it grows."""
    if size <= len(values):
        return values
    grown = np.empty(max(size, 2 * len(values)), values.dtype)
    grown[:len(values)] = values
    return grown


class UnitStore:
    """Numbers per unit, worked out by ``work_out`` for each new unit only.

    ``work_out`` takes a list of units and returns one sequence of numbers for
    each. Once over ``limit`` units are held, the store starts afresh."""

    def __init__(self, work_out: Callable[[list], Sequence[Sequence[int]]], dtype=np.int32, limit: int = 700_000):
        self._work_out, self._dtype, self._limit = work_out, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self._places = _Places()
        self._numbers = np.empty(1 << 16, self._dtype)
        self._starts = np.zeros(1 << 16, np.int64)  # of each unit's numbers, and where the last unit's end

    def numbers(self, units: list) -> np.ndarray:
        """The numbers of all given units, one unit after the other."""
        if len(self._places) > self._limit:
            self._clear()
        known = len(self._places)
        at = np.fromiter(map(self._places.__getitem__, units), np.int64, len(units))
        if added := len(self._places) - known:
            found = self._work_out(list(islice(reversed(self._places), added))[::-1])
            counts = np.fromiter(map(len, found), np.int64, added)
            used, fresh = int(self._starts[known]), int(counts.sum())
            self._numbers = _roomy(self._numbers, used + fresh)
            self._starts = _roomy(self._starts, known + added + 1)
            self._numbers[used:used + fresh] = np.fromiter(chain.from_iterable(found), self._dtype, fresh)
            self._starts[known + 1:known + added + 1] = used + np.cumsum(counts)
        begins = self._starts[at]
        counts = self._starts[at + 1] - begins
        ends = np.cumsum(counts)
        if not len(ends):
            return self._numbers[:0]
        return self._numbers[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1])]
