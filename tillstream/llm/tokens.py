"""Text to token ids with a ``tokenizers`` file, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

# These files never merge across white space, so a text is encoded word by word.
UNIT = re.compile(r" ?\S+|\s+(?!\S)|\s")
# Python counts these as white space, tokenizers do not; a null marks word keys below.
UNSAFE = re.compile("[\x00\x1c-\x1f]")
# Punctuation that may follow a word and always begins a token of its own.
PUNCTUATION = ",.;:!?*%$&#|"
SLICE_CHARS = 1 << 20
WORDS_PER_CALL = 64
# Texts encoded at a time: the tokenizer holds a hundred bytes and more for each token until their ids are taken.
TEXTS_PER_CALL = 256


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Numbers(dict):
    """Numbers keys from 0 as they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens.

    The strings of special tokens are ordinary text.  Words repeat, so each is
    encoded once and remembered; the memory starts anew after ``max_words``.

    A remembered key is a word that follows a space; after a null character it
    stands without that space, and after a line break it opens a line.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(names.values()) + 1, bool)
        self.closes = np.zeros(len(self.opens), bool)
        for name, i in names.items():
            self.opens[i] = name.startswith("Ġ")
            self.closes[i] = name.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.where = _Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids, one after the other, and how many each has."""
        ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(texts), TEXTS_PER_CALL):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + TEXTS_PER_CALL], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_plain``, for words of letters that each follow a space: many in one call, cut where words begin or end."""
        groups = [words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        ids, _ = self._plain([" " + " ".join(g) for g in groups])
        for cuts in (np.flatnonzero(self.opens[ids]), np.r_[0, np.flatnonzero(self.closes[ids])[:-1] + 1]):
            if len(cuts) == len(words):
                return ids, np.diff(np.r_[cuts, len(ids)])
        return self._plain([" " + w for w in words])

    def _remember(self, numbers: list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts[numbers] = len(self.ids) + np.cumsum(lengths) - lengths
        self.lengths[numbers] = lengths
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self) -> None:
        """Encode the keys that were numbered since the last call."""
        where, new = self.where, self.where.new
        words, others, whole, ended = [], [], [], []
        for key in new:  # stems and marks of the keys seen here are added to the list
            word = key.rstrip(PUNCTUATION)
            if word != key and word.lower().isalpha():
                whole.append(where[key])
                ended += where[word], where["\0" + key[len(word) :]]
            elif key.isalpha():
                words.append(key)
            else:
                others.append(key)
        where.new = []
        more = np.zeros(len(where) - len(self.starts), np.int64)
        self.starts, self.lengths = np.append(self.starts, more), np.append(self.lengths, more)
        if words:
            self._remember([where[k] for k in words], *self._words(words))
        if others:
            plain = [k[1:] if k[:1] == "\0" else k if k[:1] == "\n" else " " + k for k in others]
            self._remember([where[k] for k in others], *self._plain(plain))
        if whole:
            ids, lengths = self._gather(np.array(ended))
            self._remember(whole, ids, lengths.reshape(-1, 2).sum(1))

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[at] - (ends - lengths), lengths) + np.arange(total)], lengths

    @staticmethod
    def _keys(text: str) -> list[str]:
        """The text as keys of the memory."""
        keys = text.replace("\n", " \n").split(" ")
        if keys[0][:1] != "\n" and "" not in keys and "\n" not in keys and len(text.split()) == len(keys):
            keys[0] = "\0" + keys[0]
            return keys
        return [u[1:] if u[0] == " " and len(u) > 1 and not u.isspace() else "\0" + u for u in UNIT.findall(text)]

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.where) > self.max_words:
            self._forget()
        numbers = []
        for text in texts:
            keys = self._keys(text)
            numbers.append(np.fromiter(map(self.where.__getitem__, keys), np.int64, len(keys)))
        if self.where.new:
            self._learn()
        for own in numbers:
            yield self._gather(own)[0]

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; a long one is taken in slices cut between words."""
        if UNSAFE.search(text):
            return self._plain([text])[0]
        parts, start = [], 0
        between = re.compile(r"(?<=\S) (?=\S)")
        while len(text) - start > SLICE_CHARS and (cut := between.search(text, start + SLICE_CHARS)):
            parts += self._group([text[start : cut.start()]])
            start = cut.start()
        parts += self._group([text[start:]])
        return np.concatenate(parts)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; short texts are encoded together, null counts as empty."""
        group: list[str] = []
        size = 0
        for text in texts:
            text = text if isinstance(text, str) else ""
            if len(text) > SLICE_CHARS or UNSAFE.search(text):
                yield from self._group(group)
                group, size = [], 0
                yield self.encode(text)
                continue
            group.append(text)
            size += len(text)
            if size > SLICE_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    return TextEncoder(path)
