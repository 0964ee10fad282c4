"""Token ids of single words, kept from one batch of texts to the next."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from barflow.llm.words import Words

MOST_WORDS = 1 << 20
WORDS_AT_ONCE = 1 << 14


class WordTokens:
    """Encodes each distinct word once, and forgets all words when there are over MOST_WORDS of them.

    Word k has the ids ``ids[begin[k]:begin[k] + size[k]]``.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.code = np.empty(0, np.uint64)
        self.begin = self.size = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def find(self, words: Words) -> np.ndarray:
        """The number k of each word, valid until the next call."""
        distinct, first, number = np.unique(words.code, return_index=True, return_inverse=True)
        if len(self.code) + len(distinct) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.code, distinct)
        new = np.append(self.code, np.uint64(0))[at] != distinct
        new |= at == len(self.code)
        sizes, ids = self._encode(words, first[new])
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        self.code = np.insert(self.code, at[new], distinct[new])
        self.begin = np.insert(self.begin, at[new], begin)
        self.size = np.insert(self.size, at[new], sizes)
        self.ids = np.concatenate([self.ids, ids])
        return (at + np.cumsum(new) - new)[number]

    def _encode(self, words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, sizes, parts = words.data.tobytes(), [], [np.empty(0, np.uint32)]
        for k in range(0, len(which), WORDS_AT_ONCE):
            some = which[k:k + WORDS_AT_ONCE]
            texts = [data[s:e].decode() for s, e in zip(words.start[some].tolist(), words.end[some].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes += map(len, ids)
            parts.append(np.fromiter((i for x in ids for i in x), np.uint32))
        return np.array(sizes, np.int64), np.concatenate(parts)
