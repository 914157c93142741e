"""Token ids of whole texts by a tokenizer that drops white space."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_WORDS = 600_000
"""Words whose ids an encoder remembers before it starts afresh."""

WORDS_AT_ONCE = 20_000
"""The tokenizer's own result for a word is a hundred times as large as its ids."""

# Lower-casing first would change these: special tokens and combining marks.
_AS_IS = "<\\||\\|>|[̀-ͯ]"


# Byte-level tokenizers write printable bytes as themselves and number the others from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512), strict=False))


class WordEncoder:
    """Encodes each distinct word once and assembles texts from word ids.

    Right for byte-pair tokenizers that lower-case, split words from punctuation
    and drop white space; the ids are then those of the whole text."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  Words of Latin letters, with or without closing
        points or commas, need none of the tokenizer's normalising and splitting."""
        merge = self.tokenizer.model.tokenize
        found: list = [None] * len(words)
        others = []
        for at, word in enumerate(words):
            stem = word.rstrip(".,").lower()
            if stem.isalpha() and max(stem) < "\u0180":
                if not stem.isascii():
                    stem = stem.encode().decode("latin-1").translate(_BYTE_SIGNS)
                found[at] = [t.id for t in merge(stem)]
                if word[-1] in ".,":
                    found[at] += [t.id for t in merge(word[len(word.rstrip(".,")):])]
            else:
                others.append(at)
        for i in range(0, len(others), WORDS_AT_ONCE):
            part = others[i:i + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch([words[at] for at in part], add_special_tokens=False)
            for at, one in zip(part, encoded, strict=True):
                found[at] = one.ids
        return found

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.place]
        if new:
            found = self._encoded(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            ends = self.ends[-1] + np.cumsum(list(map(len, found)))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] - self.ends[-1])
            self.ids, self.ends = np.concatenate([self.ids, flat]), np.concatenate([self.ends, ends])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's offset in them; null texts are empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        # ascii_lower garbles slices, so lay the texts out afresh
        texts = pa.concat_arrays([texts, pa.array([], pa.large_string())])
        plain = pc.invert(pc.match_substring_regex(texts, _AS_IS))
        split = pc.ascii_split_whitespace(pc.if_else(plain, pc.ascii_lower(texts), texts))
        words = split.flatten().dictionary_encode()
        place = self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        starts, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])]


_encoders: dict[int, WordEncoder] = {}


def shared_encoder(sent) -> WordEncoder:
    """The encoder of this Python process for a broadcast tokenizer file."""
    key = hash(sent.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(sent.value)
    return _encoders[key]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
