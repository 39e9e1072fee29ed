"""Quality rules on repetition inside a text, from suffix arrays of its words.

All texts of a piece share one suffix array in which no suffix leaves its text.
Neighbours in it have the longest common prefixes, so the prefixes of at least
``REPEAT_WORDS`` words are the text's maximal repeated substrings. Their spans
together give the repeated words; the longest prefix gives the longest repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.suffixes import suffix_order
from folio.llm.words import U64, power_table, span_hashes, split_words, text_pieces

REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_REPEAT_WORDS = 50
SYMBOLS = b"#*$%&|<>"

_STEP = 0xD6E8FEB86659FD93
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def common_prefixes(values: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal words from positions ``a`` and ``b`` on, up to ``most``."""
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * power_table(_STEP, len(values)), out=sums[1:])
    a, b = np.minimum(a, b), np.maximum(a, b)
    shift = power_table(_STEP, len(values) + 1)[b - a]
    length = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        fits = np.flatnonzero(length + step <= most)
        x, y = a[fits] + length[fits], b[fits] + length[fits]
        same = (sums[x + step] - sums[x]) * shift[fits] == sums[y + step] - sums[y]
        length[fits[same]] += step
    return length


def repeats(values: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside substrings of ``min_words`` or more words found twice, and the longest such substring."""
    if not len(values):
        return (np.zeros(len(first) - 1, dtype=np.int64),) * 2
    order = suffix_order(values, first)
    text_end = np.repeat(first[1:], np.diff(first))
    a, b = order[:-1], order[1:]
    most = np.minimum(text_end[a] - a, text_end[b] - b)
    pair = np.flatnonzero((text_end[a] == text_end[b]) & (most >= min_words))
    pair = pair[values[a[pair]] == values[b[pair]]]
    pair = pair[values[a[pair] + min_words - 1] == values[b[pair] + min_words - 1]]
    length = common_prefixes(values, a[pair], b[pair], most[pair])
    long_enough = length >= min_words
    pair, length = pair[long_enough], length[long_enough]
    edge = np.zeros(len(values) + 1, dtype=np.int64)
    for start in (a[pair], b[pair]):
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
    longest = np.zeros(len(first) - 1, dtype=np.int64)
    np.maximum.at(longest, np.searchsorted(first, a[pair], side="right") - 1, length)
    return covered[first[1:]] - covered[first[:-1]], longest


def repeated_lines(data: np.ndarray, offsets: np.ndarray, has_word: np.ndarray) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line. ``has_word`` counts word bytes before each byte."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    end = np.sort(np.concatenate((breaks, offsets[1:])))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    full = has_word[end] > has_word[start]
    text, start, end = text[full], start[full], end[full]
    key = span_hashes(data, start, end)
    order = np.lexsort((key, text))
    again = (np.diff(key[order]) == 0) & (np.diff(text[order]) == 0)
    return np.bincount(text[order][1:][again], minlength=len(offsets) - 1)


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The figures of ``_COLUMNS`` for the texts ``data[offsets[i]:offsets[i + 1]]``."""
    words = split_words(data, offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    in_word = (data != 32) & ((data < 9) | (data > 13))
    n_repeat, longest = repeats(words.hashes(), words.first, REPEAT_WORDS)
    return [
        words.count,
        per_text(in_word & (data & 0xC0 != 0x80)),
        per_text(_IS_SYMBOL[data]),
        repeated_lines(data, offsets, np.concatenate(([0], np.cumsum(in_word)))),
        n_repeat,
        longest,
    ]


def repetition_figures(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text; null and empty texts give zeros, repeated rows give repeated results.

    Returns ``id_col``, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in substrings of ``REPEAT_WORDS`` or more words found twice) and
    longest_repeat (words). Other columns of ``texts`` play no part.
    """

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                columns = [pa.array(c, pa.int64()) for c in measure(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *columns], [id_col, *_COLUMNS]
                )

    rows = texts.select(F.col(id_col), F.col(text_col))
    kinds = ", ".join(f"{c} bigint" for c in _COLUMNS)
    return rows.mapInArrow(figures, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {kinds}")


def drop_repetitive(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``texts``, unchanged, whose text ``keeps_text`` would keep."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(text_at)):
                n_words, *_, n_repeat, longest = measure(data, offsets)
                good = (n_words >= MIN_WORDS) & (n_repeat * 100 <= n_words * MAX_REPEATED_PERCENT)
                yield batch.slice(first, end - first).filter(pa.array(good & (longest <= MAX_REPEAT_WORDS)))

    text_at = texts.columns.index(text_col)
    return texts.mapInArrow(keep, texts.schema)


def too_short_or_repeated() -> Column:
    """The base rule: under ``MIN_WORDS`` words, or too large a share of repeated words."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )


def keeps_text() -> Column:
    """Texts that pass the base rule and hold no repeat of more than ``MAX_REPEAT_WORDS`` words."""
    return ~too_short_or_repeated() & (F.col("longest_repeat") <= MAX_REPEAT_WORDS)
