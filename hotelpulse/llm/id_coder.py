"""Compression of token ids by context mixing and range coding.

Three predictions of the next id are mixed: the id that followed the last two ids before, the
one that followed the last id, and how frequent each id is. How much each counts depends on
how sure the first two are and on how well they did when they were as sure as that. An id is
coded by the longest context that foretold it, or else by its frequency, or plainly if it is new.

Numpy works on many blocks at once, an id of each at a time. Blocks coded together share what
they learn, so they are decoded together too. Each has a checksum of its own. All results are
whole numbers that any machine computes alike, so any machine decodes what another one wrote.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BLOCK_IDS = 1024
LANES = 4096
MAGIC = b"IDRD"
HEADER = struct.Struct("<4sII")  # magic, ids, CRC-32 of the ids

IDS = 1 << 16  # ids are smaller; as a symbol, it stands for any id that is new
SLOTS = 1 << 18  # predictions kept for the last two ids
SURE = 7  # a prediction that was right so many times more than wrong is as sure as can be
SCALE, FREQUENCY_SCALE = 26, 18  # bits of the totals of the mixed chances, and of the ids' frequencies
EAGER_IDS = 1 << 18  # after so many ids, contexts learn from every fourth one of a block
SHARE_BEGIN = (1 << 32) - 1
LEAST_SPAN = np.uint64(1 << 31)
WORD = np.uint64((1 << 32) - 1)
U1, U31, U32 = np.uint64(1), np.uint64(31), np.uint64(32)


class Mixture:
    """What all blocks that are coded side by side have learned so far."""

    def __init__(self, lanes: int, inverse: bool):
        self.longer, self.shorter = np.zeros(SLOTS, np.int32), np.zeros(IDS, np.int32)  # predicted id, and how sure in the last three bits
        self.last = self.before = np.zeros(lanes, np.int64)
        self.results = np.ones((SURE + 1) ** 2 * 3, np.int64)  # by how sure both are: the longer one, the shorter one, or none was right
        self.times, self.inverse, self.steps, self.due = np.zeros(IDS, np.int64), inverse, 0, 0
        self.weigh(np.zeros(0, np.int64))

    def weigh(self, ids: np.ndarray) -> None:
        """Count ``ids``, and set all chances by what has been counted."""
        self.times += np.bincount(ids.ravel(), minlength=IDS)
        known = self.times > 0
        total, free = max(int(self.times.sum()), 1), (1 << FREQUENCY_SCALE) - int(known.sum()) - 1
        share = np.append(known + self.times * (free - free // (total + 1)) // total, 0)
        share[IDS] = (1 << FREQUENCY_SCALE) - share.sum()
        upto = np.cumsum(share)
        self.new_from = int(upto[IDS - 1])  # the share of all new ids is the last one
        self.shares = upto - share | upto << 32  # where each id's begins and ends, in one number that is looked up at once
        self.shares[:IDS][~known] = self.shares[IDS]
        if self.inverse:
            self.at_share = np.repeat(np.arange(IDS + 1).astype(np.uint16), share)  # the symbol for new ids becomes 0
        results = self.results.reshape(-1, 3)
        parts = ((1 << SCALE) - (2 << FREQUENCY_SCALE)) * results[:, :2] // results.sum(axis=1, keepdims=True)
        self.first, self.second = parts[:, 0].copy(), parts.sum(axis=1)
        self.due = self.steps + 1 + self.steps // 2

    def predict(self) -> None:
        """Let both contexts say which id comes next in each lane, and how much that counts."""
        self.at = (self.last * 40503 + self.before * 30011 >> 2) & SLOTS - 1
        self.long, self.short = self.longer.take(self.at), self.shorter.take(self.last)
        self.trust = (self.long & SURE) << 3 | self.short & SURE
        self.long_id, self.short_id = self.long >> 3, self.short >> 3
        self.long_end, self.short_end = self.first.take(self.trust), self.second.take(self.trust)
        self.rest = (1 << SCALE) - self.short_end

    def part_of(self, shares: np.ndarray, long: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each lane's part of the total begins, and its size."""
        begin = self.short_end + ((shares & SHARE_BEGIN) * self.rest >> FREQUENCY_SCALE)
        end = self.short_end + ((shares >> 32) * self.rest >> FREQUENCY_SCALE)
        begin = np.where(long, 0, np.where(short, self.long_end, begin))
        return begin, np.where(long, self.long_end, np.where(short, self.short_end, end)) - begin

    def learn(self, ids: np.ndarray, long: np.ndarray, short: np.ndarray) -> None:
        """Tell every lane which id it was, and which contexts foretold it."""
        if self.steps % 4 == 0 or self.steps * len(ids) < EAGER_IDS:
            self.correct(ids, long, short)
        self.before, self.last = self.last, ids
        self.steps += 1

    def correct(self, ids: np.ndarray, long: np.ndarray, short: np.ndarray) -> None:
        self.results += np.bincount(self.trust * 3 + np.where(long, 0, 2 - short), minlength=len(self.results))
        fresh = (ids << 3).astype(np.int32)
        for table, at, said, right in ((self.longer, self.at, self.long, long), (self.shorter, self.last, self.short, self.short_id == ids)):
            sure = said & SURE
            table[at] = np.where(right, said + (sure < SURE), np.where(sure > 0, said - 1, fresh))


def turned(table: np.ndarray) -> np.ndarray:
    """The transposed table, written out a few rows at a time, which spares the processor's caches."""
    out = np.empty(table.shape[::-1], table.dtype)
    for i in range(0, len(table), 64):
        out[:, i:i + 64] = table[i:i + 64].T
    return out


def encode_lanes(ids: np.ndarray) -> list[bytes]:
    """Code the rows of ``ids`` (ids below 65536) side by side."""
    lanes, length = ids.shape
    model, counted = Mixture(lanes, inverse=False), 0
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 63, np.uint64)
    # 32 bits each, and what is carried into the word before; an id takes 42 bits at most
    out = np.zeros((length * 42 // 32 + 4, lanes), np.uint64)
    flat, end = out.reshape(-1), np.arange(lanes)

    def narrow(rows: slice | np.ndarray, begin: np.ndarray, size: np.ndarray | int, bits: int) -> None:
        """Go on with ``size`` parts of the span from ``begin`` on, out of 2 to the power ``bits``."""
        part = span[rows] >> np.uint64(bits)
        value, left, at = low[rows] + part * begin.view(np.uint64), part * np.asarray(size).view(np.uint64), end[rows]
        short = left < LEAST_SPAN
        flat[at] = value >> U31  # counts only if the end moves on
        end[rows] = at + short * lanes
        low[rows] = np.where(short, (value << U32) & ~(U1 << np.uint64(63)), value)
        span[rows] = left << (short * U32)

    for step, column in enumerate(turned(ids)):
        column = column.astype(np.int64)
        if step == model.due:
            model.weigh(ids[:, counted:step])
            counted = step
        model.predict()
        long, short = model.long_id == column, model.short_id == column
        shares = model.shares.take(column)
        narrow(slice(None), *model.part_of(shares, long, short), SCALE)
        new = np.flatnonzero((shares & SHARE_BEGIN == model.new_from) & ~(long | short))
        if len(new):
            narrow(new, column[new], 1, 16)
        model.learn(column, long, short)
    flat[end], flat[end + lanes] = low >> U31, (low << U1) & WORD
    ends = end // lanes + 2
    out = out[:ends.max()]
    for row in range(len(out) - 1, 0, -1):
        out[row - 1] += out[row] >> U32
    words = turned(out.astype("<u4"))
    return [w[:e].tobytes() for w, e in zip(words, ends)]


def decode_lanes(coded: list[bytes], length: int) -> np.ndarray:
    """The rows that ``encode_lanes`` coded, ``length`` ids each."""
    lanes = len(coded)
    model, counted = Mixture(lanes, inverse=True), 0
    words = np.zeros((lanes, max(map(len, coded)) // 4 + 3), np.uint64)
    for row, data in zip(words, coded):
        row[:len(data) // 4] = np.frombuffer(data, "<u4", len(data) // 4)
    # the code has 63 bits, so each word that it takes up begins with the last bit of one and goes on with the next
    code, words = words[:, 0] >> U1, words.T
    flat = ((words[:-1] << U31 | words[1:] >> U1) & WORD).reshape(-1)
    code, at, last = code << U32 | flat[:lanes], np.arange(lanes, 2 * lanes), len(flat) - 1
    span, ids = np.full(lanes, 1 << 63, np.uint64), np.zeros((length, lanes), np.uint16)

    def narrow(rows: slice | np.ndarray, part: np.ndarray, begin: np.ndarray, size: np.ndarray | int) -> None:
        value, left, place = code[rows] - part * begin.view(np.uint64), part * np.asarray(size).view(np.uint64), at[rows]
        short = left < LEAST_SPAN
        bits = short * U32
        code[rows] = value << bits | flat.take(place, mode="clip") * short
        at[rows] = np.minimum(place + short * lanes, last)
        span[rows] = left << bits

    for step in range(length):
        if step == model.due:
            model.weigh(ids[counted:step])
            counted = step
        model.predict()
        part = span >> np.uint64(SCALE)
        point = np.minimum((code // part).astype(np.int64), (1 << SCALE) - 1)
        long, short = point < model.long_end, point < model.short_end
        # the last share that begins at or before the point; the quotient is exact enough for its whole part
        share = ((((np.maximum(point - model.short_end, 0) + 1) << FREQUENCY_SCALE) - 1) / model.rest).astype(np.int64)
        new = np.flatnonzero((share >= model.new_from) & ~short)
        symbols = model.at_share.take(share).astype(np.int64)
        symbols[new] = IDS
        narrow(slice(None), part, *model.part_of(model.shares.take(symbols), long, short))
        column = np.where(long, model.long_id, np.where(short, model.short_id, symbols))
        if len(new):
            part = span[new] >> np.uint64(16)
            column[new] = np.minimum(code[new] // part, np.uint64(IDS - 1))
            narrow(new, part, column[new], 1)
        model.learn(column, long, short & ~long | (model.short_id == column))
        ids[step] = column
    return ids.T


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of ids as bytes, which ``decode_blocks`` reads when it gets all of them in the same order."""
    if any(len(b) and b.max() >= IDS for b in blocks):
        raise ValueError("ids must be below 65536")
    coded = []
    for i in range(0, len(blocks), LANES):
        group = blocks[i:i + LANES]
        ids = np.zeros((len(group), max(map(len, group))), np.uint16)
        for row, block in zip(ids, group):
            row[:len(block)] = block
        sums = [crc32(b.astype("<u4").tobytes()) for b in group]
        # shorter blocks are padded: their decoder stops at the number of ids in the header
        coded += [HEADER.pack(MAGIC, len(b), s) + data for b, s, data in zip(group, sums, encode_lanes(ids))]
    return coded


def decode_blocks(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of all blocks that were encoded together; fails if one is damaged or missing."""
    blocks = []
    for i in range(0, len(coded), LANES):
        group = coded[i:i + LANES]
        heads = [HEADER.unpack_from(c) for c in group]
        if any(magic != MAGIC for magic, _, _ in heads):
            raise ValueError("not a block of token ids")
        ids = decode_lanes([c[HEADER.size:] for c in group], max(n for _, n, _ in heads))
        for row, (_, n, expected) in zip(ids, heads):
            block = row[:n].astype("<u4")
            if crc32(block.tobytes()) != expected:
                raise ValueError("a block of token ids is damaged")
            blocks.append(block)
    return blocks
