"""Token ids of whole texts, for operators that write or pack them.

Byte-level BPE never merges across the boundary between a visible character and the white space
after it, so a text's ids are the ids of its words (each with the white space before it) one
after another. Each Python worker numbers the words it meets and remembers their ids. The words
of many texts are told apart and looked up at once, and new ones are encoded piece by piece, so
that a word seen before with another comma or full stop costs little. That is several times
faster than encoding every text anew.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_DOCUMENT = 0
#: Words that a worker remembers before it starts afresh, in some 600 bytes each.
REMEMBERED_WORDS = 1_000_000
#: Characters of text that are looked up at once, unless one text is longer.
CHARACTERS_AT_ONCE = 4_000_000

#: Stands between words while they are told apart.
_MARK = "\0"
#: White space that belongs together: only a single space between visible characters starts a word.
_RUNS_OF_SPACE = [a + b + c for a in " \n" for b in " \n" for c in " \n"]
_OTHER_SPACE = [c for c in map(chr, range(0x10000)) if c.isspace() and c not in " \n"]
_MARK_WORDS = re.compile(r"(?<=\S)(?= \S)").sub

#: Latin letters. Byte-level BPE encodes letters, digits and signs apart, with a space before them.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PIECES = re.compile(rf"'(?:[sdmt]|ll|re|ve)| ?[{_LETTERS}]+| ?[0-9]+| ?[!-/:-@\[-`{{-~]+|[ \n](?!\s)").findall


def mark_words(text: str) -> str:
    """The text with a mark between parts that can be encoded one by one."""
    if text[-2:].isspace() or any(s in text for s in _RUNS_OF_SPACE) or any(s in text for s in _OTHER_SPACE):
        return _MARK_WORDS(_MARK, text)
    return text.replace(" ", _MARK + " ").replace("\n", _MARK + "\n").removeprefix(_MARK)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class _PieceIds(dict):
    """Ids of pieces that the tokenizer never divides before it merges."""

    def __init__(self, tokenizer):
        self._tokenize = tokenizer.model.tokenize
        # The characters that stand for a character's bytes in the vocabulary.
        letters = [c for c in map(chr, range(0x250)) if _PIECES(c)]
        self._as_bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, piece: str) -> list[int]:
        self[piece] = ids = [token.id for token in self._tokenize(piece.translate(self._as_bytes))]
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library, to the ids that the
    library gives for the whole text. A special token's string inside a text gets that token's id."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        #: Texts that hold one of these are encoded whole.
        self._undivided = [_MARK, *(token.content for token in self._tokenizer.get_added_tokens_decoder().values())]
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        """Start with one entry, the empty word, which stands for the end of a document."""
        self._numbers, self._pieces = _Numbers({"": 0}), _PieceIds(self._tokenizer)
        self._ids, self._n_ids = np.full(1 << 16, END_OF_DOCUMENT, "<u4"), 1
        self._first, self._count = np.zeros(1 << 16, np.int64), np.ones(1 << 16, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], first_number: int) -> None:
        """Remember the ids of new words, numbered from ``first_number``. Words with characters that
        the pieces do not cover are left to the tokenizer as a whole."""
        found, others = [], []
        for k, word in enumerate(words):
            pieces = _PIECES(word)
            if len(pieces) == 1 and pieces[0] == word:
                found.append(self._pieces[word])
            elif "".join(pieces) == word:
                found.append([i for piece in pieces for i in self._pieces[piece]])
            else:
                found.append([])
                others.append(k)
        for k, ids in zip(others, self._encode([words[k] for k in others])):
            found[k] = ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        end, n_ids = first_number + len(words), self._n_ids + int(counts.sum())
        self._first, self._count = _with_room(self._first, end), _with_room(self._count, end)
        self._ids = _with_room(self._ids, n_ids)
        self._first[first_number:end] = self._n_ids + np.cumsum(counts) - counts
        self._count[first_number:end] = counts
        self._ids[self._n_ids:n_ids] = np.fromiter(chain.from_iterable(found), "<u4", n_ids - self._n_ids)
        self._n_ids = n_ids

    def _documents(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._numbers) > self._remembered:
            self._forget()
        # Texts that are encoded whole count as empty here.
        marked = {k: text for k, text in enumerate(texts) if any(part in text for part in self._undivided)}
        joined = "".join(mark_words(text) + 2 * _MARK if text and k not in marked else _MARK for k, text in enumerate(texts))
        split = pc.split_pattern(pa.array([joined], pa.large_string()), _MARK).values
        words = split.slice(0, len(split) - 1).dictionary_encode()
        known = len(self._numbers)
        distinct = words.dictionary.to_pylist()
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
        if len(self._numbers) > known:
            self._learn([distinct[k] for k in np.flatnonzero(numbers >= known).tolist()], known)
        numbers = numbers[words.indices.to_numpy()]
        counts = self._count[numbers]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.arange(before[-1]) + np.repeat(self._first[numbers] - before[:-1], counts)]
        found = np.split(ids, before[np.flatnonzero(numbers == 0)[:-1] + 1])
        for k, text in marked.items():
            found[k] = np.array([*self._encode([text])[0], END_OF_DOCUMENT], "<u4")
        return found

    def documents(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text its ids as 32-bit numbers, then the end-of-document id, which is all that a
        null or empty text has."""
        waiting, characters = [], 0
        for text in texts:
            waiting.append(text or "")
            characters += len(waiting[-1])
            if characters >= CHARACTERS_AT_ONCE:
                yield from self._documents(waiting)
                waiting, characters = [], 0
        if waiting:
            yield from self._documents(waiting)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values``, in an array of twice the needed size if they have no room for ``size``."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.empty(2 * size - len(values), values.dtype)])


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, remembered: int = REMEMBERED_WORDS) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return TextEncoder(tokenizer_file, remembered)


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
