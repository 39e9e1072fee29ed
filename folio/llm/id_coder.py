"""Context-mixing range coder for runs of token ids.

A block is cut into equally long lanes that are coded side by side, one id of
every lane in each step, by numpy. All lanes share one adaptive model: what an
id's two, one and zero predecessors make likely, learnt from the steps before.
The id last seen after the same two ids and the one last seen after the same id
get shares of the code range that follow how often such predictions have come
true; the frequencies of all ids fill the rest. The decoder repeats every step,
so nothing of the model is stored. Each block starts from an empty model and
carries the checksum of its ids.

Layout, little-endian: magic ``FCM1``, number of ids, number of lanes, size of
the vocabulary, crc32 of the ids as unsigned 32-bit integers (all uint32), then
each lane's number of code words (uint32), then the words (uint32), lane by lane.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"FCM1"
LANE_IDS = 256
MOST_LANES = 4096
SHARE_BITS = 16
FREQUENCY_BITS = 20
PAIR_BITS = 18
SURE_BITS = 2
SURE = (1 << SURE_BITS) - 1
U64, LOW = np.uint64, np.uint64(0xFFFFFFFF)
WORD = U64(32)


class Model:
    """Predictions from order 2, 1 and 0; encoder and decoder update it alike."""

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        # The id seen last in a context, times SURE + 1, plus the trust in it.
        self.next = [np.zeros(1 << PAIR_BITS, dtype=np.int32), np.zeros(vocabulary, dtype=np.int32)]
        self.hits = np.ones((2, (SURE + 1) ** 2), dtype=np.int64)
        self.tries = np.full((SURE + 1) ** 2, 64, dtype=np.int64)
        self.counts = np.ones(vocabulary, dtype=np.int64)
        self.uncounted: list[np.ndarray] = []
        self.seen, self.rebuild_at = 0, 0
        self.last = np.zeros((2, lanes), dtype=np.int64)
        self.symbols: np.ndarray | None = None
        self._count_ids()

    def _count_ids(self) -> None:
        """Turn the counts so far into code ranges; every id keeps a share."""
        if self.uncounted:
            self.counts += np.bincount(np.concatenate(self.uncounted), minlength=self.vocabulary)
            self.uncounted.clear()
        room = (1 << FREQUENCY_BITS) - self.vocabulary
        ends = np.cumsum(self.counts)
        self.ends = ends * room // ends[-1] + np.arange(1, self.vocabulary + 1)
        self.ends[-1] = 1 << FREQUENCY_BITS
        self.starts = np.concatenate(([0], self.ends[:-1]))
        self.rebuild_at, self.symbols = self.seen + self.seen // 3 + 1, None

    def slots(self) -> np.ndarray:
        """The id of each point of the frequency range, for the decoder."""
        if self.symbols is None:
            self.symbols = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.ends - self.starts)
        return self.symbols

    def predict(self) -> None:
        before, last = self.last
        self.at = [(before * 0x9E3779B1 + last * 0x85EBCA6B >> 7) & ((1 << PAIR_BITS) - 1), last]
        found = [table.take(at) for table, at in zip(self.next, self.at, strict=True)]
        self.guess = [x >> SURE_BITS for x in found]
        self.trusted = [x & SURE for x in found]
        self.kind = (self.trusted[0] << SURE_BITS) + self.trusted[1]
        share = (self.hits << SHARE_BITS) // (self.tries + 64)
        first_end = share[0] + 1
        self.first_end = first_end.take(self.kind)
        self.second_end = (first_end + share[1] + 1).take(self.kind)

    def update(self, ids: np.ndarray) -> None:
        right = [guess == ids for guess in self.guess]
        # For each kind: how often both were wrong, the first was right, only the second was.
        outcome = np.where(right[0], 1, right[1] * np.int32(2))
        came = np.bincount((self.kind << 2) + outcome, minlength=4 * len(self.tries)).reshape(-1, 4)
        self.tries += came.sum(axis=1)
        self.hits += came[:, 1:3].T
        fresh = ids.astype(np.int32) << SURE_BITS
        for order in (0, 1):
            guess, trust = self.guess[order] << SURE_BITS, self.trusted[order]
            doubted = np.where(trust > 1, guess, fresh) + (trust >> 1)
            self.next[order][self.at[order]] = np.where(right[order], guess + np.minimum(trust + 1, SURE), doubted)
        self.uncounted.append(ids)
        self.seen += len(ids)
        self.last = np.stack((self.last[1], ids))
        if self.seen >= self.rebuild_at:
            self._count_ids()


def _narrow(low, width, start, size, bits):
    """Take the part ``start .. start + size`` of ``2**bits`` of each range."""
    unit = width >> U64(bits)
    return low + unit * start.astype(U64), unit * size.astype(U64)


def _settle(low, width):
    """Lanes whose range is too narrow to go on; a range across a word's edge ends there."""
    short = np.flatnonzero(width <= LOW)
    if len(short):
        a, w = low[short], width[short]
        width[short] = np.where((a ^ (a + w - U64(1))) >> WORD != 0, (LOW - (a & LOW)) + U64(1), w)
    return short


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ``ids`` (each below ``vocabulary``) as one self-contained block."""
    n = len(ids)
    lanes = int(np.clip(n // LANE_IDS, 1, MOST_LANES))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, dtype=np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    low, width = np.zeros(lanes, dtype=U64), np.full(lanes, 2**64 - 1, dtype=U64)
    used, out = np.zeros(lanes, dtype=np.int64), np.zeros((lanes, 2 * steps + 1), dtype=np.uint32)

    def emit(low: np.ndarray, width: np.ndarray, lane: np.ndarray) -> None:
        short = _settle(low, width)
        if len(short):
            to = lane[short]
            out[to, used[to]] = low[short] >> WORD
            used[to] += 1
            low[short] <<= WORD
            width[short] <<= WORD

    every, model = np.arange(lanes), Model(vocabulary, lanes)
    for now in table:
        model.predict()
        first, second = model.guess[0] == now, model.guess[1] == now
        start = np.where(first, 0, np.where(second, model.first_end, model.second_end))
        end = np.where(first, model.first_end, np.where(second, model.second_end, 1 << SHARE_BITS))
        low, width = _narrow(low, width, start, end - start, SHARE_BITS)
        emit(low, width, every)
        rest = np.flatnonzero(~(first | second))
        if len(rest):
            start = model.starts[now[rest]]
            part = _narrow(low[rest], width[rest], start, model.ends[now[rest]] - start, FREQUENCY_BITS)
            emit(*part, rest)
            low[rest], width[rest] = part
        model.update(now)
    out[every, used] = (low + LOW) >> WORD  # the first number of the range whose later words are zero
    used += 1
    words = out[np.arange(out.shape[1]) < used[:, None]]
    head = np.array([n, lanes, vocabulary, zlib.crc32(ids.astype("<u4").tobytes())], dtype="<u4")
    return MAGIC + head.tobytes() + used.astype("<u4").tobytes() + words.astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    if block[:4] != MAGIC or len(block) < 20:
        raise ValueError("not a block of coded ids")
    n, lanes, vocabulary, checksum = np.frombuffer(block, dtype="<u4", count=4, offset=4).tolist()
    rest = np.frombuffer(block, dtype="<u4", offset=20, count=(len(block) - 20) // 4)
    used = rest[:lanes].astype(np.int64)
    if len(rest) != lanes + used.sum():
        raise ValueError("a block of coded ids is cut off")
    words = np.concatenate((rest[lanes:].astype(U64), np.zeros(2, dtype=U64)))
    ends = np.cumsum(used)
    at = ends - used

    def read(lane: np.ndarray) -> np.ndarray:
        here = at[lane]
        at[lane] += 1
        return np.where(here < ends[lane], words[np.minimum(here, len(words) - 1)], U64(0))

    every = np.arange(lanes)
    code = read(every) << WORD | read(every)
    steps = -(-n // lanes)
    low, width = np.zeros(lanes, dtype=U64), np.full(lanes, 2**64 - 1, dtype=U64)
    table, model = np.zeros((steps, lanes), dtype=np.int64), Model(vocabulary, lanes)

    def follow(low: np.ndarray, width: np.ndarray, code: np.ndarray, lane: np.ndarray) -> None:
        short = _settle(low, width)
        if len(short):
            code[short] = code[short] << WORD | read(lane[short])
            low[short] <<= WORD
            width[short] <<= WORD

    for step in range(steps):
        model.predict()
        point = ((code - low) // (width >> U64(SHARE_BITS))).astype(np.int64)
        first = point < model.first_end
        second = ~first & (point < model.second_end)
        start = np.where(first, 0, np.where(second, model.first_end, model.second_end))
        end = np.where(first, model.first_end, np.where(second, model.second_end, 1 << SHARE_BITS))
        low, width = _narrow(low, width, start, end - start, SHARE_BITS)
        follow(low, width, code, every)
        now = np.where(first, model.guess[0], model.guess[1])
        rest = np.flatnonzero(~(first | second))
        if len(rest):
            a, w, c = low[rest], width[rest], code[rest]
            point = np.minimum((c - a) // (w >> U64(FREQUENCY_BITS)), U64((1 << FREQUENCY_BITS) - 1))
            found = model.slots()[point.astype(np.int64)]
            a, w = _narrow(a, w, model.starts[found], model.ends[found] - model.starts[found], FREQUENCY_BITS)
            follow(a, w, c, rest)
            low[rest], width[rest], code[rest], now[rest] = a, w, c, found
        table[step] = now
        model.update(now)
    ids = np.ascontiguousarray(table.T).reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of coded ids does not match its checksum")
    return ids
