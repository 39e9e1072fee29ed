"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

Texts are cut where no vocabulary piece can reach across: before each run of
spaces and around line feeds. All words that a task has not met yet are encoded
together. Their symbols lie in flat arrays; each round finds the best pair of
every word with a segmented minimum (best score first, then leftmost), merges
it, and closes the gaps, until no word has a pair left that the vocabulary holds.

A very long word would need one round for each of its merges over all of its
symbols, so words beyond ``LONG_WORD`` symbols take the same merges in the same
order from a heap.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from folio.llm.word_ids import WordIds
from folio.llm.words import text_pieces

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LONG_WORD = 256
NO_RANK = np.int64(1) << 30
_WORD = re.compile(rb"\n| *[^ \n]+| +")
_loaded: dict[str, PieceEncoder] = {}
_processors: dict[str, SentencePieceProcessor] = {}


class PieceEncoder:
    """The merges of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        sp = load_processor(model_file)
        self.end_id = sp.eos_id()
        size = sp.vocab_size()
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        pieces = {
            sp.id_to_piece(i): i
            for i in range(size)
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        }
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("pieces of this model cross word boundaries")
        if sp.normalize("A  ﬁ\n") != f"{SPACE}A{SPACE}{SPACE}ﬁ\n":
            raise ValueError("only models that leave texts as they are, after a leading space, are supported")
        scores = np.array([sp.get_score(i) for i in pieces.values()])
        rank = dict(zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist(), strict=True))
        symbols = dict(pieces)
        for piece in pieces:
            for char in piece:
                symbols.setdefault(char, size + len(symbols))
        self.vocab_size = size
        self.unknown = size + len(symbols)  # characters of no piece: this number plus their code point
        self.char_symbols = np.arange(0x110000) + self.unknown
        for char in (s for s in symbols if len(s) == 1):
            self.char_symbols[ord(char)] = symbols[char]
        self.loose_chars = {number: char for char, number in symbols.items() if number >= size}
        merges = {
            (symbols[piece[:i]], symbols[piece[i:]]): (rank[piece], number)
            for piece, number in pieces.items()
            for i in range(1, len(piece))
            if piece[:i] in symbols and piece[i:] in symbols
        }
        table = np.array([(a << 32 | b, r, m) for (a, b), (r, m) in merges.items()], dtype=np.int64)
        self.pair_keys, self.pair_ranks, self.pair_pieces = table[np.argsort(table[:, 0])].T.copy()
        self.merges = merges
        self.words = WordIds(self.encode_words)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbours; ``NO_RANK`` where no piece joins them."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK), self.pair_pieces[at]

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; the result is ordered by word."""
        done = []
        rank, piece = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), dtype=np.int64)

        def refresh(at: np.ndarray) -> None:
            at = at[at >= 0]
            pair = np.append(word, -1)[at + 1] == word[at]
            rank[at[~pair]] = NO_RANK
            at = at[pair]
            rank[at], piece[at] = self._pairs(symbols[at], symbols[at + 1])

        refresh(np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(symbols)), first)
            open_word = best >> 32 < NO_RANK
            if not open_word.all():
                stays = np.repeat(open_word, np.diff(np.append(first, len(symbols))))
                done.append((symbols[~stays], word[~stays]))
                shift = np.cumsum(~stays)
                best = best[open_word] & 0xFFFFFFFF
                best -= shift[best]
                symbols, word, rank, piece = symbols[stays], word[stays], rank[stays], piece[stays]
            else:
                best &= 0xFFFFFFFF
            if not len(best):
                break
            symbols[best] = piece[best]
            keep = np.ones(len(symbols), dtype=bool)
            keep[best + 1] = False
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            best -= np.arange(len(best))
            refresh(np.concatenate((best, best - 1)))
        symbols, word = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, best pair first from a heap."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (found := self.merges.get((symbols[i], symbols[j]))):
                heapq.heappush(heap, (found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of separate words, and how many each word has."""
        lengths = np.array([len(w.decode()) for w in words])
        codes = np.frombuffer(b"".join(words).replace(b" ", SPACE.encode()).decode().encode("utf-32-le"), dtype="<u4")
        symbols = self.char_symbols[codes]
        word = np.repeat(np.arange(len(words)), lengths)
        long_words = np.flatnonzero(lengths > LONG_WORD)
        if len(long_words):
            starts = np.cumsum(lengths) - lengths
            merged = [self._merge_long(symbols[starts[i] : starts[i] + lengths[i]].tolist()) for i in long_words]
            short = lengths[word] <= LONG_WORD
            symbols, word = self._merge_rounds(symbols[short], word[short]) if short.any() else (symbols[:0], word[:0])
            symbols = np.concatenate((symbols, *merged))
            word = np.concatenate((word, np.repeat(long_words, [len(m) for m in merged])))
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        else:
            symbols, word = self._merge_rounds(symbols, word)
        return self._fall_back(symbols, word, len(words))

    def _fall_back(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that are no piece of their own as their UTF-8 bytes."""
        loose = np.flatnonzero(symbols >= self.vocab_size)
        if len(loose):
            names = self.loose_chars
            spelled = [(names.get(s) or chr(s - self.unknown)).encode() for s in symbols[loose].tolist()]
            size = np.ones(len(symbols), dtype=np.int64)
            size[loose] = [len(s) for s in spelled]
            is_byte = np.repeat(symbols >= self.vocab_size, size)
            symbols, word = np.repeat(symbols, size), np.repeat(word, size)
            symbols[is_byte] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return symbols.astype(np.int32), np.bincount(word, minlength=n_words)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]`` with the end id, and ids per text."""
        text = data.tobytes()
        words: list[bytes] = []
        n_words = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            found = _WORD.findall(b" " + text[a:b].replace(SPACE.encode(), b" ")) if b > a else []
            words += found
            n_words.append(len(found))
        ids, per_word = self.words.lookup(words)
        ends = np.concatenate(([0], np.cumsum(per_word)))[np.cumsum(n_words)]
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1


def load_processor(model_file: str) -> SentencePieceProcessor:
    """The library's own reader of a model file, loaded once for each Python worker."""
    if model_file not in _processors:
        path = model_file if os.path.exists(model_file) else SparkFiles.get(os.path.basename(model_file))
        _processors[model_file] = SentencePieceProcessor(model_file=path)
    return _processors[model_file]


def load_encoder(model_file: str) -> PieceEncoder:
    """The merges of a model file, loaded once for each Python worker."""
    if model_file not in _loaded:
        _loaded[model_file] = PieceEncoder(model_file)
    return _loaded[model_file]


def encode_texts(
    texts: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Encode each text into piece ids that end with the model's end id.

    Returns ``id_col`` and ``ids array<int>``, one row per input row, repeated
    ids included. With ``decode``, the text that the library decodes from the ids
    follows as ``decoded``. Null and empty texts give the end id alone. Other columns of
    ``texts`` are ignored, whatever their names. ``model_file`` is a path that
    every worker can open, or the name of a file sent with ``SparkContext.addFile``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model_file)
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                ids, count = encoder.encode(data, offsets)
                ends = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))
                columns = [batch.column(0).slice(first, end - first), lists]
                if decode:
                    columns.append(_decoded(lists, load_processor(model_file)))
                yield pa.RecordBatch.from_arrays(columns, [id_col, "ids", "decoded"][: len(columns)])

    rows = texts.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(encode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode)


def _decoded(lists: pa.ListArray, processor: SentencePieceProcessor) -> pa.Array:
    return pa.array([processor.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in lists], pa.string())


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded string``, the text that the model's library gives for ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_processor(model_file)
        for batch in batches:
            lists = batch.column(1)
            for first in range(0, len(lists), 256):
                part = lists.slice(first, 256)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, 256), part, _decoded(part, processor)], [id_col, "ids", "decoded"]
                )

    rows = encoded.select(F.col(id_col), F.col("ids"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{id_col}` {kind}, ids array<int>, decoded string")
