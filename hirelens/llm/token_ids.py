"""Token ids of many texts, encoding each word once.

The vocabulary's rules never join what white space separates, so a text's ids are
those of its words in a row. Texts repeat words; a worker remembers their ids.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

from hirelens.llm.text_arrays import Texts

#: Words remembered before starting over; bounds a worker's memory.
MOST_WORDS = 1_000_000
#: Words of these characters are their own normal form, but for case.
PLAIN = re.compile("[!-~À-ÿ]+")
#: How the vocabulary in word_bpe_49k.json divides a word.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


class WordEncoder:
    """Encodes texts with a vocabulary that splits at white space and ignores case."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pieces: dict[str, list[int]] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 16, np.int64)

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = [t.id for t in self.model.tokenize("".join(map(BYTE_CHARS.__getitem__, piece.encode())))]
        return ids

    def _word(self, word: str) -> list[int]:
        if PLAIN.fullmatch(word) and "<|" not in word:
            return [i for piece in PIECES.findall(word.lower()) for i in self._piece(piece)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = list(map(self._word, words))
        n, total = len(self.known), int(self.first[len(self.known)])
        self.known.update(zip(hashes, range(n, n + len(found))))
        ends = total + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        self.first = _with_room(self.first, n + len(found) + 1)
        self.first[n + 1 : n + len(found) + 1] = ends
        self.ids = _with_room(self.ids, total + len(ids))
        self.ids[total : total + len(ids)] = ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        words = texts.words()
        unique, at, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        data = texts.data.tobytes()
        self._learn([keys[i] for i in new], [data[words.start[at[i]] : words.end[at[i]]].decode() for i in new])
        number = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        start, sizes = self.first[number], self.first[number + 1] - self.first[number]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(start - before[:-1], sizes) + np.arange(before[-1])], before[words.of]
