"""Numbers about the words of a text, looked up once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from hotelpulse.llm.tokens import encoder, slices

CACHED_WORDS = 500_000
CACHED_CHARS = 200


class WordTable(dict):
    """Maps each word to its row in a table of the numbers that ``describe`` gives for it.

    ``split`` cuts a text into words. Long words hardly come again, so they aren't kept. A new
    table takes the room of the tokenizers' words that earlier tasks left in this Python worker.
    """

    def __init__(self, describe: Callable[[str], Sequence[float]], width: int, split: Callable[[str], list[str]] = str.split):
        encoder.cache_clear()
        self.describe, self.split, self.used, self.rows = describe, split, 0, np.zeros((1024, width), np.float32)

    def __missing__(self, word: str) -> int:
        at = self.used
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.describe(word)
        self.used += 1
        if len(word) <= CACHED_CHARS:
            self[word] = at
        return at

    def of(self, text: str | None) -> Iterator[np.ndarray]:
        """The rows of a text's words in order, in parts if the text is very long."""
        for part in slices(text or ""):
            if self.used > CACHED_WORDS:
                self.clear()
                self.used = 0
            words = self.split(part)
            numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            yield self.rows[numbers]
