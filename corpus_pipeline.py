"""From raw documents to token ids: the stages of the training-data pipeline in order.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
keeps, with the columns of ``documents``; the last one returns their encoding.
``run`` writes what each stage returns to the shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import jobs, near_duplicates, piece_encoding, repetition, source_mixing, substring_dedup
from folio.session import run_dir
from folio.sources.tables import read_table


def varied_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.drop_repetitive(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out that stand in an earlier document. Other documents keep their text as it is."""
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text", "n_chars")))
    found = substring_dedup.remove_repeated_passages(docs, carry=others, keep_spacing=True)
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("bigint")}
    return found.select(*(new.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return source_mixing.mix_sources(docs).select(docs.columns)


def encoded_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents: doc_id, n_tokens, ids and the SHA-256 of the text that the ids decode to."""
    model = jobs.tokenizer_path(piece_encoding.MODEL_FILE)
    return piece_encoding.encode_texts(docs, model, decode=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality rules", varied_texts),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mixing", mixed_sources),
    ("piece encoding", encoded_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
