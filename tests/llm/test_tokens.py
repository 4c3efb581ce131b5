"""Token ids against the tokenizer itself, on strings made up for these tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tablecraft.llm.tokens import TokenEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "The", "été", "ö", "ß", "Straße", "Σ", "ΑΣ", "İ", "̇", "K", "漢字", "ﾃ", "한", "하", "豈", "9", "42", ".", ",", "!", "'s", "'", "_", " ", "  ", "\n", "\t", " ", "\u0085", "\x1c", "😀", "<|endoftext|>", "</w>", "-", "²"]


def test_ids_equal_those_of_the_tokenizer():
    rng = random.Random(3)
    texts = [None, "", *["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(20_000)]]
    encode, plain = TokenEncoder(VOCABULARY, remember=5_000), Tokenizer.from_file(VOCABULARY)
    found = [ids for i in range(0, len(texts), 500) for ids in encode(texts[i : i + 500], end=7)]
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7], repr(text)


def test_new_words_with_punctuation_are_encoded_together(monkeypatch):
    encode, plain, sizes = TokenEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY), []
    ids = encode._ids
    monkeypatch.setattr(encode, "_ids", lambda tokenizer, texts: sizes.append(len(texts)) or ids(tokenizer, texts))
    letters = "abcdefghijklmnopqrstuvwxyz\u00e9"
    text = " ".join(f"{a}{b}{c}{marks}" for a in letters for b in letters for c, marks in zip("xyzst", ["***", ".%%%", "</", "_[]", "'s"]))
    assert np.frombuffer(encode([text])[0], "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
    assert sum(sizes) < len(text.split()) / 4  # only those with an apostrophe on their own
