"""Token-id files: texts as ids in document order, in compressed blocks.

A file set is a Parquet folder with one row per block. A block holds whole texts
with consecutive ids; its payload is coded by ``folio.llm.id_coder`` and can be
read without any other block. ``part`` and ``block`` give the order of the
blocks, and ``before`` the number of ids in earlier blocks of the same part.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.id_coder import decode_block, encode_block
from folio.llm.word_ids import ragged
from folio.llm.words import text_pieces

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 20
BLOCKS = (
    "part int, block int, before bigint, n_ids bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, payload binary"
)
PUNCTUATION = string.punctuation.replace("'", "")  # tokenizers part endings such as 's
MARKS = re.escape(PUNCTUATION)
RUN_BYTES = 1 << 24
RUN_WORDS = 1 << 17
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_loaded: dict[str, tuple[Encoder, int]] = {}


def plain_letters(tokenizer) -> dict[int, str]:
    """What the tokenizer makes of each European letter; empty if it does not part words from punctuation after them."""

    def pieces(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None or pieces("ab" + PUNCTUATION) != ["ab", PUNCTUATION]:
        return {}
    letters = {code: pieces(chr(code)) for code in range(ord("A"), 0x530) if chr(code).isalpha()}
    return {code: made[0] for code, made in letters.items() if len(made) == 1}


def piece_encoder(tokenizer, most_pieces: int = 20_000) -> Callable[[str], list[int]]:
    """Encode one word at a time, most of them by the tokenizer's merge model alone.

    Normalising and splitting take most of the library's time for a short word.
    European letters, with or without punctuation after them, need neither: the
    tokenizer itself tells once what it makes of each letter. Other words, and
    all words of a tokenizer that splits letters otherwise, take the whole way.
    """

    def whole(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    letters = plain_letters(tokenizer)
    if not letters:
        return whole
    simple = re.compile(f"([{''.join(map(chr, letters))}]+)([{MARKS}]*)").fullmatch
    known: dict[str, list[int]] = {}
    model = tokenizer.model

    def merged(piece: str) -> list[int]:
        if piece not in known:
            if len(known) > most_pieces:
                known.clear()
            known[piece] = [token.id for token in model.tokenize(piece)]
        return known[piece]

    def encode(word: str) -> list[int]:
        match = simple(word)
        if match is None:
            return whole(word)
        ids = merged(match[1].translate(letters))
        return ids + merged(match[2]) if match[2] else ids

    return encode


def word_encoder(tokenizer, most_runs: int = 20_000) -> Encoder:
    """Encode distinct words: all their ids in order, and the number of ids of each word.

    Runs of European letters go to the tokenizer's merge model many at a time,
    each different run once; the end-of-word mark of the last token parts them
    again. Other words, and all words of a model without such a mark, are
    encoded one by one. Nothing is kept from one call to the next but a few pieces.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    encode_word, letters = piece_encoder(tokenizer), plain_letters(tokenizer)
    mark = getattr(tokenizer.model, "end_of_word_suffix", None)

    def one_by_one(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [encode_word(word) for word in words]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.int32, count=lengths.sum()), lengths

    if not letters or not mark:
        return lambda words: one_by_one(words.to_pylist())
    parts = f"^(?P<letters>[{''.join(map(chr, letters))}]+)(?P<marks>[{MARKS}]*)$"
    is_last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    is_last[[code for token, code in tokenizer.get_vocab().items() if token.endswith(mark)]] = True
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")

    def together(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs.cast(pa.string())), " ")
        text = joined[0].as_py().translate(letters)
        ids = np.array(merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)
        ends = np.flatnonzero(is_last[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(runs) else one_by_one(runs.to_pylist())

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = pc.extract_regex(words, parts)
        plain = found.is_valid().to_numpy(zero_copy_only=False)
        found = found.drop_null()
        heads, tails = found.field("letters").dictionary_encode(), found.field("marks").dictionary_encode()
        runs = heads.dictionary
        others = tails.dictionary.to_pylist() + words.filter(pa.array(~plain)).to_pylist() + [""]
        coded = [together(runs.slice(at, most_runs)) for at in range(0, len(runs), most_runs)]
        ids, lengths = map(np.concatenate, zip(*coded, one_by_one(others), strict=True))
        # Every word is two runs: letters and punctuation, or the whole word and the empty run at the end.
        pairs = np.full((len(words), 2), len(lengths) - 1)
        pairs[plain, 0] = heads.indices.to_numpy()
        pairs[plain, 1] = len(runs) + tails.indices.to_numpy()
        pairs[~plain, 0] = len(runs) + len(tails.dictionary) + np.arange(len(words) - len(found))
        sizes = lengths[pairs]
        return ids[ragged((np.cumsum(lengths) - lengths)[pairs.ravel()], sizes.ravel())], sizes.sum(axis=1)

    return encode


def load_tokenizer(tokenizer_file: str) -> tuple[Encoder, int]:
    """An encoder of distinct words and the size of the vocabulary, loaded once for each Python worker.

    The tokenizer must drop white space, so that words are encoded independently.
    """
    if tokenizer_file not in _loaded:
        from tokenizers import Tokenizer

        path = tokenizer_file if os.path.exists(tokenizer_file) else SparkFiles.get(os.path.basename(tokenizer_file))
        tokenizer = Tokenizer.from_file(path)
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("a b\n c", "a", "b", "c")]
        if ids[0] != ids[1] + ids[2] + ids[3]:
            raise ValueError("this tokenizer does not encode words independently")
        _loaded[tokenizer_file] = word_encoder(tokenizer), tokenizer.get_vocab_size()
    return _loaded[tokenizer_file]


def encode_texts(texts: pa.Array, encode: Encoder) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ids of whole texts, some texts at a time: first row, end row, their ids, and where each text ends in these.

    Words are numbered over about ``RUN_BYTES`` of text, and each different one is encoded once.
    """
    for first, end, _, _ in text_pieces(texts, RUN_BYTES):
        words = pc.ascii_split_whitespace(texts.slice(first, end - first).fill_null(""))
        numbered = words.values.dictionary_encode()
        word_ids, sizes = encode(numbered.dictionary)
        starts, codes, ends = np.cumsum(sizes) - sizes, numbered.indices.to_numpy(), words.offsets.to_numpy()
        row = 0
        while row < end - first:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + RUN_WORDS, side="right")) - 1)
            here = codes[ends[row] : ends[stop]]
            lengths = sizes[here]
            text_ends = np.concatenate(([0], np.cumsum(lengths)))[ends[row + 1 : stop + 1] - ends[row]]
            yield first + row, first + stop, word_ids[ragged(starts[here], lengths)], text_ends
            row = stop


def write_id_files(
    texts: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID,
) -> None:
    """Encode every text, append ``end_id`` and write all ids to ``path`` in ascending order of ``id_col``.

    A null or empty text is the end id alone. Rows with equal ids are kept and
    lie next to each other; rows without an id come first. An empty table
    writes no block.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words, vocabulary = load_tokenizer(tokenizer_file)
        part = TaskContext.get().partitionId()
        block, before = 0, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            nonlocal block, before
            ids = np.concatenate([h[2] for h in held])
            row = {
                "part": part, "block": block, "before": before, "n_ids": len(ids),
                "doc_ids": [d for h in held for d in h[0]], "lengths": np.concatenate([h[1] for h in held]).tolist(),
                "payload": encode_block(ids, max(vocabulary, end_id + 1)),
            }
            block, before = block + 1, before + len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for first, end, ids, ends in encode_texts(batch.column(1), encode_words):
                doc_ids = batch.column(0).slice(first, end - first).to_pylist()
                held.append((doc_ids, np.diff(ends, prepend=0) + 1, np.insert(ids, ends, end_id)))
                if sum(len(h[2]) for h in held) >= BLOCK_IDS:
                    yield close()
        if held:
            yield close()

    arrow = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary()),
    ])
    rows = texts.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(path)


def read_id_files(
    spark: SparkSession, path: str, summary: Callable[[pa.ListArray], pa.Array] | None = None, kind: str = "bigint",
) -> DataFrame:
    """Read the texts of a file set: ``doc_id``, ``start`` (ids of all texts before it), ``n_ids`` and ``ids array<int>``.

    With ``summary``, a column ``summary`` of type ``kind`` takes the place of
    the ids. The function gets the ids of many texts, in the process that
    decoded them, so that neither they nor a second process take up memory.
    Fails if a block is damaged.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, lengths, payload = (batch.column(c)[row] for c in range(5))
                ends = np.concatenate(([0], np.cumsum(lengths.values.to_numpy())))
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(decode_block(payload.as_py()).astype(np.int32))
                )
                parts = pa.array(np.full(len(ids), part.as_py(), dtype=np.int32))
                starts = pa.array(ends[:-1] + before.as_py())
                yield pa.RecordBatch.from_arrays(
                    [parts, doc_ids.values, starts, lengths.values, summary(ids) if summary else ids],
                    ["part", "doc_id", "start", "n_ids", result],
                )

    result, kind = ("summary", kind) if summary else ("ids", "array<int>")
    blocks = spark.read.schema(BLOCKS).parquet(path)
    texts = blocks.select("part", "before", "doc_ids", "lengths", "payload").mapInArrow(
        decode, f"part int, doc_id bigint, start bigint, n_ids bigint, {result} {kind}"
    )
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    # One row for each task that wrote the files, so the broadcast side stays small at any data size.
    return texts.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_ids", result
    )
