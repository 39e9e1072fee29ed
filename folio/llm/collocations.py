"""Collocations: phrases whose words occur together more often than apart.

The texts are counted once, as streams in prefix order. Every word position
gives one key, the word with up to two words after it in its clause. Keys are
combined inside each task, dealt out by ranges and sorted, so that all phrases
with the same first words follow each other. One pass over such a range sums the
counts of one, two and three words together. Only phrases that reach the minimum
leave the pass, and everything a candidate is compared with is at least as
frequent as the candidate itself. Their streams are then merged in step, sorted
by the first words of a phrase and by its last ones, which gives the counts left
and right of each cut and those of its extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.word_ids import ragged
from folio.session import run_dir

LONGEST = 3
MIN_COUNT = 10
EXTENSION_PERCENT = 50
UNKNOWN_LANG = "und"
CHUNK_BYTES = 1 << 20
CHUNK_WORDS = 1 << 18
HELD_KEYS = 1 << 18
COMMON = 4

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _BREAK
_KEYS = pa.schema([("key", pa.binary()), ("n", pa.int64())])
_SUMS = pa.schema([("key", pa.binary()), ("words", pa.int32()), ("n", pa.int64()), ("open", pa.bool_())])


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings ``data[starts[i]:ends[i]]``."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, lengths)])]
    )


def _escaped(text: bytes) -> bytes:
    """Free the zero byte for parting words. The order of words stays the same."""
    return text.replace(b"\x01", b"\x01\x02").replace(b"\x00", b"\x01\x01")


def phrase_keys(text: bytes) -> Iterator[pa.Array]:
    """Each word with up to two words that follow it in its clause, parted by zero bytes."""
    data = np.frombuffer(_escaped(text.lower()) + b"\n", dtype=np.uint8)
    kinds = _KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return
    keep = inside.copy()
    keep[ends] = True
    packed = np.where(inside, data, 0).astype(np.uint8)[keep]
    after = np.cumsum(ends - starts + 1)
    breaks = np.cumsum(kinds == _BREAK)
    follows = np.append(breaks[starts[1:]] == breaks[ends[:-1] - 1], False)
    last = np.arange(len(starts))
    reach = follows
    for step in range(1, LONGEST):
        last += reach
        reach = reach & np.append(follows[step:], np.zeros(step, dtype=bool))
    begin = after - (ends - starts + 1)
    for at in range(0, len(starts), CHUNK_WORDS):
        part = slice(at, at + CHUNK_WORDS)
        yield _cut(packed, begin[part], after[last[part]] - 1)


def _combined(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by("key", use_threads=False).aggregate([("n", "sum")])
    return sums.select(["key", "n_sum"]).rename_columns(["key", "n"])


def _text_chunks(texts: pa.Array) -> Iterator[bytes]:
    """The texts joined by line ends, which part clauses, in chunks of about CHUNK_BYTES."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_buffer().to_pybytes())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and their counts. Common keys are held to the end of a task, the others leave once for each chunk."""
    held, rows = [], 0
    for batch in batches:
        langs, texts = batch.columns
        for lang in pc.unique(langs):
            prefix = pa.scalar(_escaped(lang.as_py().encode()), pa.binary())
            for chunk in _text_chunks(texts.filter(pc.equal(langs, lang))):
                for keys in phrase_keys(chunk):
                    found = _combined([pa.table([keys, pa.repeat(1, len(keys))], schema=_KEYS)])
                    named = pc.binary_join_element_wise(prefix, found["key"], pa.scalar(b"\0", pa.binary()))
                    sums = pa.table([named, found["n"]], schema=_KEYS)
                    common = pc.greater_equal(sums["n"], COMMON)
                    yield from sums.filter(pc.invert(common)).to_batches()
                    held.append(sums.filter(common))
                    rows += len(held[-1])
                    if rows >= HELD_KEYS:
                        yield from _combined(held).to_batches()
                        held, rows = [], 0
    if held:
        yield from _combined(held).to_batches()


def _prefixes(keys: pa.Array, words: int) -> tuple[np.ndarray, pa.Array]:
    """Which keys have ``words`` words or more, and the language with so many first words of each of those."""
    _, offsets, data = keys.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[keys.offset : keys.offset + len(keys) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8)[: at[-1]]
    parts = np.append(np.flatnonzero(flat == 0), at[-1])
    first = np.searchsorted(parts, at)
    enough = np.flatnonzero(np.diff(first) >= words)
    return enough, _cut(flat, at[enough], np.minimum(parts[first[enough] + words], at[enough + 1]))


def _sum_prefixes(min_count: int):
    """Sums over runs of equal first words in sorted keys.

    The first and the last run of a task may go on in its neighbours: these are
    marked as open. Of the others only those that reach ``min_count`` come out.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: dict[int, tuple[bytes, int, bool]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch.column(1).to_numpy()
            for words in range(LONGEST + 1):
                rows, prefixes = _prefixes(batch.column(0), words)
                if not len(rows):
                    continue
                new = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False)
                starts = np.append(0, np.flatnonzero(new) + 1)
                totals = np.add.reduceat(counts[rows], starts)
                is_open = np.zeros(len(starts), dtype=bool)
                names = prefixes.take(pa.array(starts))
                name, total, is_first = running.get(words, (None, 0, True))
                if name == names[0].as_py():
                    totals[0] += total
                    is_open[0] = is_first
                elif name is None:
                    is_open[0] = True
                elif is_first or total >= min_count:
                    yield pa.record_batch([[name], [words], [total], [is_first]], schema=_SUMS)
                running[words] = names[-1].as_py(), int(totals[-1]), bool(is_open[-1])
                out = np.flatnonzero((totals[:-1] >= min_count) | is_open[:-1])
                yield pa.record_batch(
                    [names.take(pa.array(out)), pa.repeat(pa.scalar(words, pa.int32()), len(out)), totals[out], is_open[out]],
                    schema=_SUMS,
                )
        for words, (name, total, _) in running.items():
            yield pa.record_batch([[name], [words], [total], [True]], schema=_SUMS)

    return sums


def phrase_counts(
    texts: DataFrame, min_count: int = MIN_COUNT, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Phrases of up to three words that occur ``min_count`` times or more: lang, phrase, words, n.

    A row with no words and an empty phrase counts all words of its language.
    """
    rows = texts.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_col).alias("text"))
    keys = rows.where("text IS NOT NULL").mapInArrow(_count_keys, "key binary, n bigint")
    ordered = keys.repartitionByRange("key").sortWithinPartitions("key")
    sums = ordered.mapInArrow(_sum_prefixes(min_count), "key binary, words int, n bigint, open boolean")
    # Every range has at most two open runs for each length, so this adds up a few rows of each task.
    whole = sums.groupBy("key", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))
    parts = F.split(F.col("key").cast("string"), "\0")
    plain = F.transform(parts, lambda w: F.replace(F.replace(w, F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1")))
    return whole.select(plain.alias("parts"), "words", "n").select(
        F.col("parts")[0].alias("lang"), F.array_join(F.slice("parts", 2, LONGEST), " ").alias("phrase"), "words", "n"
    )


def find_collocations(
    texts: DataFrame, per_lang: int, min_count: int = MIN_COUNT, extension_percent: int = EXTENSION_PERCENT,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``per_lang`` best phrases of two or three words of each language.

    Words are runs of characters other than spaces and tabs, with A-Z in lower
    case; phrases do not cross line ends or any of ``.,;:!?``. A phrase is cut
    after each of its words; with ``a`` occurrences of the phrase and ``l`` and
    ``r`` of the two parts, a cut scores ``floor(1000000 * a * a / (l * r))``,
    and the lowest score counts. A phrase that stands in a longer one in
    ``extension_percent`` of its occurrences or more is left out.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.
    Null texts hold no words, texts without a language count as ``und``, and
    repeated rows count each time. Equal scores are ordered by count, then
    phrase. An empty table gives no rows. Other columns are not read, whatever
    their names. Long texts are worked through in chunks of words, after one pass that
    takes some 30 times the size of the text in memory.
    """
    folder = run_dir(texts.sparkSession, "collocations")
    phrase_counts(texts, min_count, text_col, lang_col).write.parquet(folder)
    counts = texts.sparkSession.read.parquet(folder)
    known = counts.where("words > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    cuts = (
        counts.where("words > 1")
        .select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
        .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    )
    merged = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge"), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge"), ["lang", "right"])
    )
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    scored = merged.withColumn("top", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn(
        "bottom", exact["l"] * exact["r"]
    )
    best = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut")
    )
    longer = cuts.where("words > 2").select(
        "lang", F.when(F.col("k") == 1, F.col("right")).otherwise(F.col("left")).alias("phrase"), "a"
    )
    extensions = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", "n")
    return (
        best.join(extensions.hint("merge"), ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < extension_percent * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_lang)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
