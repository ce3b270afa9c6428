"""Whole-text token ids from a tokenizer file of the tokenizers library.

The library encodes each distinct unit of text once per worker; the ids of a
text are those of its units, which equals encoding the text as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

from tillroll.llm.units import UnitStore, byte_units, slices, spaced, unit_text

#: Words of Western European letters, with ASCII punctuation but no apostrophe after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, str]:
    """Non-ASCII letters of plain words as byte-level models spell them: printable
    bytes stand for themselves, the others for the characters from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    spelled = {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A file of the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Token ids of texts for one tokenizer definition (its JSON text).

    Knows two kinds of tokenizer: those that keep white space in byte-level
    units, and those that drop it and lower the case. Strings of special
    tokens inside a text count as ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each Spark task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._keeps_white = self._tokenizer.normalizer is None
        self._store = UnitStore(self._encode_units)

    def _encode_units(self, units: list) -> list[list[int]]:
        """Plain words go straight to the merge model, as normaliser and splitter
        would only lower their case or mark their leading space and part them
        from the punctuation; all others take the whole way."""
        out: list = [None] * len(units)
        other = []
        piece = self._model.tokenize
        for i, unit in enumerate(units):
            plain = _PLAIN(unit) if isinstance(unit, str) else None
            if plain:
                word, mark = plain.groups()
                word = "\u0120" + word if self._keeps_white else word.lower()
                ids = [t.id for t in piece(word if word.isascii() else word.translate(_BYTE_LETTERS))]
                out[i] = ids + [t.id for t in piece(mark)] if mark else ids
            else:
                other.append(i)
        texts = [unit_text(units[i]) for i in other]
        for i, encoding in zip(other, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            out[i] = encoding.ids
        return out

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text; a missing text counts as empty."""
        cut = byte_units if self._keeps_white else lambda part: spaced(part).split(" ")
        parts = [self._store.numbers(cut(part)) for part in slices(text or "")]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder, kept from task to task with the units it has met."""
    return TextEncoder(definition)
