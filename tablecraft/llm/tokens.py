"""Token ids of many texts, by a tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from operator import itemgetter

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: A full stop or comma after other punctuation, with which it forms one token or more.
#: The patterns begin with plain characters, which are found much faster than a class of them.
AFTER_PUNCTUATION = re.compile(r"\. (?<=[\W_]\. )"), re.compile(r", (?<=[\W_], )")

#: Words that no tokenizer splits or rewrites before it looks up their parts: lower-case letters of Western Europe.
PLAIN_WORD = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")

#: A plain word with punctuation after it, which every tokenizer of this kind splits off; an apostrophe may belong to letters.
MARKED_WORD = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]+)")

#: Plain words encoded as one text, and texts at a time.
TOGETHER, TEXTS = 50, 100


class TokenEncoder:
    """Token ids of many texts, each followed by an end id, as little-endian unsigned 32-bit integers.

    For vocabularies that lower-case, split words from punctuation, treat white space as a mere
    separator and mark the end of a word: every word is encoded once and remembered. New words of
    letters, with or without punctuation after them, are encoded together, their ids told apart by the marks. A null text has the end id only.
    Once ``remember`` words are collected, those not used since the last time are forgotten.
    """

    def __init__(self, tokenizer_file: str, remember: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores already
        self.remember = remember
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word, self.ends_sentence = np.zeros((2, max(vocabulary.values()) + 1), bool)
        for token, i in vocabulary.items():
            self.ends_word[i] = token.endswith("</w>")
            self.ends_sentence[i] = re.fullmatch(r"[^\w\s]*[.!?][^\w\s]*</w>", token) is not None
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # what was known when ``known`` last began afresh

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str], ids: np.ndarray, parts: int = 1) -> None:
        """Remember the ids of ``words``, unless the marks show that some word isn't made of as many ``parts``."""
        stops = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        if len(stops) == parts * len(words):
            stops = stops[parts - 1 :: parts]
            raw = ids.tobytes()
            self.known.update(zip(words, map(raw.__getitem__, map(slice, [0, *stops], stops))))

    def _learn_together(self, words: list[str], spaced: list[str], parts: int = 1) -> None:
        """Learn ``words`` from texts of many; ``spaced`` has them with spaces between their ``parts``."""
        for i in range(0, len(words), TOGETHER * TEXTS):
            some = spaced[i : i + TOGETHER * TEXTS]
            texts = [" ".join(some[k : k + TOGETHER]) for k in range(0, len(some), TOGETHER)]
            self._add(words[i : i + TOGETHER * TEXTS], np.concatenate(self._ids(self.plain, texts)), parts)

    def _learn(self, words: set[str]) -> None:
        again = list(filter(self.before.__contains__, words))
        self.known.update(zip(again, map(self.before.__getitem__, again)))
        words = words.difference(again)
        plain = list(filter(PLAIN_WORD.fullmatch, words))
        self._learn_together(plain, plain)
        marked = list(filter(None, map(MARKED_WORD.fullmatch, words.difference(plain))))
        self._learn_together([m[0] for m in marked], [f"{m[1]} {m[2]}" for m in marked], 2)
        letters = [w for w in words.difference(self.known) if w.isalpha()]
        for i in range(0, len(letters), 1000):
            part = letters[i : i + 1000]
            self._add(part, self._ids(self.tokenizer, [" ".join(part)])[0])
        others = list(words.difference(self.known))
        self.known.update(zip(others, [ids.tobytes() for ids in self._ids(self.tokenizer, others)]))

    def _words(self, text: str | None) -> list[str]:
        text = (text or "").replace("\n", " ") + " "
        if "\u03a3" in text:  # a capital sigma has two small forms, so its texts are left to the tokenizer
            return text.split(" ")
        text = text.lower()
        if not any(p.search(text) for p in AFTER_PUNCTUATION):
            text = text.replace(". ", " . ").replace(", ", " , ")
        return text.split(" ")

    def __call__(self, texts: list[str | None], end: int = 0) -> list[bytes]:
        split, last = [self._words(t) for t in texts], end.to_bytes(4, "little")
        if len(self.known) > self.remember:
            self.before, self.known = self.known, {}
        self._learn(set().union(*split).difference(self.known))  # of a dictionary itself, not of a view, which would be walked
        return [b"".join(itemgetter(*words)(self.known)) + last for words in split]  # any text gives two words or more


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str, remember: int) -> TokenEncoder:
    """One for all tasks of a Python worker, so that they share what it knows."""
    return TokenEncoder(tokenizer_file, remember)
