"""Removal of passages that appeared earlier in the corpus, found with compressed full-text indexes.

A passage is any run of ``WINDOW_WORDS`` words. Comparing all texts with an index
of all texts would grow with the square of the corpus, so passages are dealt to
index shards by content: the smallest hash of the word groups inside a window,
its anchor, is the same wherever the window stands. Neighbouring windows with one
anchor form a segment.

1. Segments whose anchor occurs once go no further, unless they hold one window
   twice, as texts do that repeat a few words over and over.
2. Of equal segments, every one but the earliest is a repeat as a whole.
3. The earliest segments go to the shards by anchor. Each shard builds its
   indexes and searches its segments backwards in them.
4. Segments of very frequent anchors would fill a shard. They skip steps 2 and 3:
   all their windows count as repeats but the earliest of each content, which an
   aggregation finds without bringing the equal windows together.
5. The repeated windows return to their texts and are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.fm_index import SegmentIndex
from folio.llm.word_ids import ragged
from folio.llm.words import U64, Words, mix, power_table, split_words, text_pieces, windows
from folio.session import run_dir

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
MOST_WINDOWS = 32  # of one segment
FREQUENT_ANCHOR = 1 << 16
INDEX_WORDS = 1 << 19

_STEP = 0xC2B2AE3D27D4EB4F


def anchored_windows(words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every window of the texts: text, first word in the text, anchor and content hash."""
    grams, gram_runs = windows(values, words.first, ANCHOR_WORDS)
    whole, runs = windows(values, words.first, WINDOW_WORDS)
    text = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    start = np.arange(runs[-1]) - runs[text]
    if not len(whole):
        return text, start, whole, whole
    span, least = 1, grams
    while span < WINDOW_WORDS - ANCHOR_WORDS + 1:
        more = min(span, WINDOW_WORDS - ANCHOR_WORDS + 1 - span)
        least = np.minimum(least[:-more], least[more:])
        span += more
    return text, start, least[start + gram_runs[text]], whole


def segments(words: Words) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    Returns text, first word in the text, number of windows, anchor, content hash
    and whether two windows of the run are equal.
    """
    values = words.hashes()
    text, start, anchor, whole = anchored_windows(words, values)
    if not len(whole):
        return *(np.zeros(0, dtype=np.int64),) * 5, np.zeros(0, dtype=bool)
    new = (np.diff(anchor, prepend=anchor[0] ^ U64(1)) != 0) | (start == 0)
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(anchor)))
    parts = -(-length // MOST_WINDOWS)
    begin = ragged(np.zeros_like(parts), parts) * MOST_WINDOWS + np.repeat(begin, parts)
    size = np.diff(np.append(begin, len(anchor)))
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * power_table(_STEP, len(values)), out=sums[1:])
    word = words.first[text[begin]] + start[begin]
    back = power_table(pow(_STEP, -1, 1 << 64), len(values))[word]
    content = mix((sums[word + size + WINDOW_WORDS - 1] - sums[word]) * back + size.astype(U64))
    order = np.argsort(whole, kind="stable")
    segment = np.repeat(np.arange(len(begin)), size)[order]
    twice = np.zeros(len(begin), dtype=bool)
    twice[segment[1:][(np.diff(whole[order]) == 0) & (np.diff(segment) == 0)]] = True
    return text[begin], start[begin], size, anchor[begin].astype(np.int64), content.astype(np.int64), twice


def _find_segments(texts: DataFrame) -> DataFrame:
    """doc_id, span (first word and number of windows in one number), anchor, content and twice of every segment."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                text, start, size, anchor, content, twice = segments(split_words(data, offsets))
                ids = batch.column(0).slice(first, end - first).take(pa.array(text))
                span = start * 64 + size
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, (span, anchor, content, twice))],
                    ["doc_id", "span", "anchor", "content", "twice"],
                )

    return texts.mapInArrow(find, "doc_id bigint, span bigint, anchor bigint, content bigint, twice boolean")


def _earliest_windows(texts: DataFrame, anchors: np.ndarray) -> DataFrame:
    """doc_id and start of the earliest of all equal windows, for each content with one of the sorted ``anchors``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                words = split_words(data, offsets)
                text, start, anchor, whole = anchored_windows(words, words.hashes())
                anchor = anchor.astype(np.int64)
                near = np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)
                rows = np.flatnonzero(anchors[near] == anchor)
                ids = batch.column(0).slice(first, end - first).take(pa.array(text[rows]))
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, (start[rows], anchor[rows], whole[rows].astype(np.int64)))],
                    ["doc_id", "start", "anchor", "content"],
                )

    found = texts.mapInArrow(find, "doc_id bigint, start bigint, anchor bigint, content bigint")
    return found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")


def _segment_words(texts: DataFrame, earliest: DataFrame) -> DataFrame:
    """Word hashes of the earliest segments, with the anchor that deals them to shards."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for first, end, data, offsets in text_pieces(batch.column(1)):
                words = split_words(data, offsets)
                part = spans.slice(first, end - first)
                text = np.repeat(np.arange(end - first), part.value_lengths().to_numpy())
                span, anchor = (part.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
                start, size = span >> 6, (span & 63) + WINDOW_WORDS - 1
                flat = words.hashes()[ragged(words.first[text] + start, size)]
                ends = np.concatenate(([0], np.cumsum(size)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int64)))
                ids = batch.column(0).slice(first, end - first).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), ids, pa.array(start), lists], ["key", "doc_id", "start", "words"]
                )

    spans = earliest.groupBy("doc_id").agg(F.collect_list(F.struct("span", "anchor")).alias("spans"))
    return texts.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        cut, "key bigint, doc_id bigint, start bigint, words array<bigint>"
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the segments of a shard, some anchors at a time, and report the spans that start earlier elsewhere."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        ids, start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        lists = rows.column("words").combine_chunks()
        size = lists.value_lengths().to_numpy()
        first = np.concatenate(([0], np.cumsum(size)))
        words = lists.flatten().to_numpy().astype(U64)
        inside = np.arange(len(words)) - first[:-1].repeat(size)
        place = np.unique(ids, return_inverse=True)[1].repeat(size) << 40 | start.repeat(size) + inside
        found = SegmentIndex(words, first, place, WINDOW_WORDS).earlier_elsewhere(words, first, place)
        edge = np.diff(np.concatenate(([0], found, [0])))
        a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # The last words of a segment start no window, so no run reaches the next segment.
        segment = np.searchsorted(first, a, side="right") - 1
        begin = start[segment] + a - first[segment]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[segment]), pa.array(begin), pa.array(begin + b - a)], ["doc_id", "a", "b"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(h.column("words").flatten()) for h in held) >= INDEX_WORDS:
            rows = pa.Table.from_batches(held)
            keys = rows.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield search(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
    if held:
        yield search(pa.Table.from_batches(held))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id, a, b, earliest: the windows from word a to b - 1 on start earlier in the corpus too.

    Rows marked ``earliest`` take windows out of the others' ranges again.
    """
    spark, texts = texts.sparkSession, texts.where("doc_id is not null")
    found = _find_segments(texts)
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice")
    path = run_dir(spark, "repeated-anchors")
    found.drop("twice").join(anchors, "anchor").select(
        "doc_id", "span", "anchor", "content", (F.col("n") > FREQUENT_ANCHOR).alias("frequent")
    ).write.parquet(path)
    candidates, frequent = (spark.read.parquet(path).where(F.col("frequent") == f).drop("frequent") for f in (False, True))
    place = F.struct("doc_id", "span")
    earliest = candidates.groupBy("anchor", "content").agg(F.min(place).alias("first"))
    start = F.shiftright("span", 6)
    windows_of = ("doc_id", start.alias("a"), (start + F.col("span").bitwiseAND(63)).alias("b"))
    copies = candidates.join(earliest, ["anchor", "content"]).where(place != F.col("first")).select(*windows_of)
    shards = _segment_words(texts, earliest.select("first.*", "anchor")).repartition("key")
    searched = shards.sortWithinPartitions("key").mapInArrow(_search, "doc_id bigint, a bigint, b bigint")
    repeats = copies.union(searched)
    # Few: each stands for more than FREQUENT_ANCHOR segments.
    keys = np.sort(np.array([row.anchor for row in frequent.select("anchor").distinct().collect()], dtype=np.int64))
    if not len(keys):
        return repeats.withColumn("earliest", F.lit(False))
    firsts = _earliest_windows(texts, keys).select("doc_id", F.col("start").alias("a"), (F.col("start") + 1).alias("b"))
    return repeats.union(frequent.select(*windows_of)).withColumn("earliest", F.lit(False)).union(
        firsts.withColumn("earliest", F.lit(True))
    )


def _repeated_words(n_words: int, a: pa.Array, b: pa.Array, earliest: pa.Array) -> np.ndarray:
    """Which words of a text lie in a window that ``repeated_windows`` reports."""
    a, b = (np.minimum(x.to_numpy(), n_words) for x in (a, b))
    first = earliest.to_numpy(zero_copy_only=False)
    edge = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edge, a[~first], 1)
    np.add.at(edge, b[~first], -1)
    starts = np.cumsum(edge) > 0
    starts[a[first]] = False
    before = np.concatenate((np.zeros(WINDOW_WORDS, dtype=np.int64), np.cumsum(starts[:-1])))
    return before[WINDOW_WORDS:] > before[:-WINDOW_WORDS]


def remove_repeated_passages(
    texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Column | None = None, keep_spacing: bool = False
) -> DataFrame:
    """Cut every word out that lies in a run of ``WINDOW_WORDS`` words found earlier in the corpus.

    Earlier means in a text with a smaller id, or further up in the same text;
    runs are judged on the texts as given. Returns doc_id, n_words, n_removed and
    kept_text (the other words, joined by single spaces), one row per input row.
    Null and empty texts have no words. Ids are integers that name one text; rows
    that repeat an id and its text get equal results. Texts without an id stay
    whole and count as no one's source. Other columns play no part; ``carry`` adds
    an expression of them to the result as ``carried``. With ``keep_spacing``,
    texts that lose no word come back exactly as they were.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = []
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    words = (text.as_py() or "").encode().split()
                    kept = words
                    if spans.is_valid:
                        repeated = _repeated_words(len(words), *(spans.values.field(i) for i in range(3)))
                        kept = list(compress(words, (~repeated).tolist()))
                    whole = keep_spacing and len(kept) == len(words)
                    new_text = text.as_py() if whole else b" ".join(kept).decode()
                    rows.append((len(words), len(words) - len(kept), new_text))
                n_words, n_removed, kept_text = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(n_words), pa.array(n_removed), pa.array(kept_text, pa.string()),
                        *part.columns[3:],
                    ],
                    names,
                )

    rows = texts.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    found = repeated_windows(rows).groupBy("doc_id")
    spans = found.agg(F.collect_list(F.struct("a", "b", "earliest")).alias("spans"))
    extra = [] if carry is None else [carry.alias("carried")]
    whole_rows = texts.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), *extra)
    result = T.StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    result = T.StructType([*result, *whole_rows.schema[2:]])
    names = result.names
    joined = whole_rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans", *whole_rows.columns[2:])
    return joined.mapInArrow(cut, result)
