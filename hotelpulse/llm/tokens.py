"""Token ids of whole texts with the tokenizers library.

Words repeat, so each is encoded once and its ids are kept. That gives the ids of the
whole text as long as the tokenizer never joins characters across the cuts made here.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 250_000
SEEN_SLOTS = 1 << 22
CACHED_CHARS = 200
SLICE_CHARS = 1 << 20
GROUP_CHARS = 1 << 23  # of texts that are encoded together
#: A space that no token spans together with what is before it, and one that may not be such.
WORD_SPACE, OTHER_SPACE = re.compile(r"(?<!\s) | (?=\S)"), re.compile(r" (?!\S)")
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(text: str, slice_chars: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a text before single spaces into parts of about ``slice_chars``."""
    start = 0
    while start < len(text):
        end = start + slice_chars
        while 0 <= (end := text.find(" ", end)) < len(text) - 1 and (text[end - 1].isspace() or text[end + 1].isspace()):
            end += 1
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


class Letters(dict):
    """Letters as the tokenizer's model gets to see them, by code point."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = seen = "".join(p for p, _ in model_input(self.tokenizer, chr(code)))
        return seen


def model_input(tokenizer, text: str) -> list[tuple[str, tuple[int, int]]]:
    normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return tokenizer.pre_tokenizer.pre_tokenize_str(normal)


def cut(word: str) -> list[str]:
    """Cut where no token can span: around line breaks, or else before a last full stop or comma."""
    parts, start, line = [], 0, word.find("\n", 1)
    while line > 0:
        if not word[line - 1].isspace():
            parts.append(word[start:line])
            start = line
            if word[line + 1:line + 2].isalnum():
                parts.append("\n")
                start += 1
        line = word.find("\n", line + 1)
    if not parts and word[-1:] in (".", ",") and word[-2:-1].lower().isalnum():
        return [word[:-1], word[-1]]
    return [*parts, word[start:]]


class Words(dict):
    """Words and their ids as little-endian 32-bit integers, encoded when first asked for.

    Only words that come again are kept, since many never do and each Python worker of an
    executor has such a memory, idle ones too.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters, self.seen = Letters(tokenizer), bytearray(SEEN_SLOTS)
        self.space = model_input(tokenizer, " a")[0][0].removesuffix("a")

    def __missing__(self, word: str) -> bytes:
        letters = word.removeprefix(" ")
        if letters.isalpha() and (letters.isascii() or letters.lower().isalpha() and is_normalized("NFC", letters)):
            # one word of letters: straight to the model, which is most of the work saved
            seen = letters.translate(self.letters)
            ids = [t.id for t in self.model.tokenize(seen if letters is word else self.space + seen)]
        elif len(parts := cut(word)) > 1:
            return self.remember(word, b"".join([self[p] for p in parts]))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.remember(word, array("I", ids).tobytes())

    def remember(self, word: str, encoded: bytes) -> bytes:
        """Keep the ids of a word that came before, unless it is very long."""
        slot = hash(word) % SEEN_SLOTS  # words that share one may be kept too early
        if self.seen[slot] and len(word) <= CACHED_CHARS:
            self[word] = encoded
        self.seen[slot] = 1
        return encoded


def word_cuts(text: str) -> str:
    """The text with a NUL before each space where a word begins."""
    return WORD_SPACE.sub("\0 ", text) if OTHER_SPACE.search(text) else text.replace(" ", "\0 ")


def inner_cuts(words: pa.Array) -> pa.Array:
    """Words with a NUL where no token can span: after letters before a mark, and around line breaks."""
    words = pc.replace_substring_regex(words, f"([{LETTER}])([!-/:-@\\[-`{{-~])", "\\1\0\\2")
    return pc.replace_substring_regex(words, f"([!-~{LETTER}])\n([0-9{LETTER}])", "\\1\0\n\0\\2")


def joined_ids(texts: pa.Array, ids_of: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The ids of texts whose parts have a NUL between them; ``ids_of`` gets each different part once."""
    lists = pc.split_pattern(texts, "\0")
    parts = lists.flatten().dictionary_encode()
    ids = ids_of(parts.dictionary).take(parts.indices)
    _, ends, data = ids.buffers()
    ends = np.frombuffer(ends, np.int32)[lists.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data])


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words.

    Right for byte-level BPE tokenizers that split before a single space and between letters
    and other characters, whether a space belongs to the next word's token or to none.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = Words(self.tokenizer)

    def encode(self, text: str) -> bytes:
        ids = []
        for part in slices(text):
            if len(self.words) > CACHED_WORDS:
                self.words.clear()  # those seen so far are kept again as soon as they come
            # runs of spaces have tokens of their own
            words = [part] if "  " in part or "\0" in part else part.replace(" ", "\0 ").split("\0")
            ids.append(b"".join(map(self.words.__getitem__, words)))
        return b"".join(ids)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """What ``encode`` gives for each text, with less work: texts are taken together, and each word once."""
        parts, ends, chars, begun = [], [], 0, []
        for text in texts:
            for part in slices(text):
                if chars + len(part) > GROUP_CHARS:
                    *done, begun = self.encode_group(parts, [*ends, len(parts)], begun)
                    yield from map(b"".join, done)
                    parts, ends, chars = [], [], 0
                parts.append(part)
                chars += len(part)
            ends.append(len(parts))
        yield from map(b"".join, self.encode_group(parts, ends, begun))

    def encode_group(self, parts: list[str], ends: list[int], begun: list[bytes]) -> list[list[bytes]]:
        """The ids of the parts up to each end; the first text has ``begun`` before."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        cut = pa.array(["" if "\0" in p else word_cuts(p) for p in parts], pa.string())
        found = joined_ids(cut, lambda words: joined_ids(inner_cuts(words), self.ids_of)).to_pylist()
        found = [self.encode(p) if "\0" in p else ids for p, ids in zip(parts, found)]
        return [(begun if i == 0 else []) + found[start:end] for i, (start, end) in enumerate(zip([0, *ends], ends))]

    def ids_of(self, words: pa.Array) -> pa.Array:
        return pa.array(map(self.words.__getitem__, words.to_pylist()), pa.binary())


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept between tasks until one needs the memory for other words."""
    return Encoder(path)
