"""Conversations rebuilt from the quotations in messages.

A message quotes others in lines that begin with ``>``, once for each level.
Its own text and each quoted level fall into passages, parted by blank lines. The
hash of a quoted passage, free of line breaks and letter case, leads to the latest
earlier message that wrote it. The message behind the least deeply quoted
passages is the one replied to. Replies form trees, each of them a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.components import tree_roots
from folio.session import run_dir

BLOCK_IDS = 1 << 16  # ids whose messages are put in order by one task

_MARKS = re.compile(r"(?:[ \t]?>)+")
_INTRODUCTION = re.compile(r"\b(?:wrote|writes):\s*$")


def passage_hash(lines: list[str]) -> int:
    """Hash of a passage that ignores line breaks, repeated spaces and letter case."""
    plain = " ".join(" ".join(lines).casefold().split())
    return int.from_bytes(hashlib.blake2b(plain.encode(), digest_size=8).digest(), "little", signed=True)


def parse_message(text: str) -> tuple[str, list[tuple[int, int]]]:
    """Own text without quotations, and (level, hash) of every passage; own passages have level 0.

    A line that introduces a quotation ("Ann wrote:") belongs to neither.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    depth = -1  # no passage is open
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        body = line[marks.end() :] if marks else line
        if level > max(depth, 0) and own and _INTRODUCTION.search(own[-1]):
            own.pop()
            if passages and passages[-1][0] == 0:
                passages[-1][1].pop()
        if not level:
            own.append(line)
        if not body.strip():
            depth = -1
        elif level == depth:
            passages[-1][1].append(body)
        else:
            passages.append((level, [body]))
            depth = level
    found = [(level, passage_hash(lines)) for level, lines in passages if lines]
    return "\n".join(own).strip(), found


def _parsed(messages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = zip(*(parse_message(t.as_py() or "") for t in batch.column(1)), strict=True)
            passages = [[{"level": level, "hash": value} for level, value in f] for f in found]
            kind = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(passages, kind)], ["id", "text", "passages"]
            )

    return messages.mapInArrow(parse, "id bigint, text string, passages array<struct<level: int, hash: bigint>>")


def _latest_writer(passages: DataFrame) -> DataFrame:
    """Add ``writer``: the latest earlier message that wrote the passage itself.

    Passages of one hash are handled in blocks of ids, so that a very common
    passage is spread over many tasks; a block also knows the last writer before it.
    """
    block = passages.withColumn("block", F.floor(F.col("id") / BLOCK_IDS))
    wrote = F.when(F.col("level") == 0, F.col("id"))
    inside = Window.partitionBy("hash", "block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = block.groupBy("hash", "block").agg(F.max(wrote).alias("last"))
    earlier = blocks.select("hash", "block", F.max("last").over(before).alias("earlier"))
    return block.withColumn("near", F.max(wrote).over(inside)).join(earlier, ["hash", "block"]).select(
        "id", "level", F.coalesce("near", "earlier").alias("writer")
    )


def link_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Put messages into conversations by what they quote.

    Ids are integers that grow with time. Returns one row per message:
    conversation_id (its first message), position in it (from 1; a reply comes
    after what it replies to), message_id, parent_id (null if nothing known is
    quoted) and text without quotations. Messages without an id are left out. Of
    rows that repeat an id, one counts. Null and empty texts are messages that
    quote nothing. Other columns play no part.
    """
    spark = messages.sparkSession
    rows = messages.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    path = run_dir(spark, "parsed-messages")
    _parsed(rows.where("id is not null").groupBy("id").agg(F.max("text").alias("text"))).write.parquet(path)
    parsed = spark.read.parquet(path)

    quoted = _latest_writer(parsed.select("id", F.inline("passages"))).where("level > 0 and writer is not null")
    votes = quoted.groupBy("id", "writer").agg(F.min("level").alias("level"), F.count("*").alias("n"))
    best = F.max_by("writer", F.struct(-F.col("level"), "n", "writer"))
    path = run_dir(spark, "replies")
    votes.groupBy("id").agg(best.alias("parent")).write.parquet(path)
    replies = spark.read.schema("id bigint, parent bigint").parquet(path)

    roots = tree_roots(replies.withColumnRenamed("id", "node"))
    placed = (
        parsed.select("id", "text")
        .join(replies, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("conversation", F.coalesce("root", "id"))
        .withColumn("block", F.floor(F.col("id") / BLOCK_IDS))
    )
    before = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("conversation", "block").agg(F.count("*").alias("n"))
    offsets = sizes.select("conversation", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conversation", "block").orderBy("id")
    return placed.withColumn("place", F.row_number().over(inside)).join(offsets, ["conversation", "block"]).select(
        F.col("conversation").alias("conversation_id"),
        (F.col("offset") + F.col("place")).alias("position"),
        F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"),
        "text",
    )
