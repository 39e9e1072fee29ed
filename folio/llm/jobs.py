"""The training-data jobs: one function of (spark, data_dir) per result table.

Each reads whole tables of ``data_dir``, runs one operator with its production
settings and derives the columns of the result.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (
    code_search,
    collocations,
    id_files,
    license_scan,
    main_text,
    near_duplicates,
    ordinal_quality,
    piece_encoding,
    repetition,
    source_mixing,
    substring_dedup,
    whitening,
)
from folio.session import run_dir
from folio.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each license notice in a document, with its span and matched share."""
    return license_scan.find_notices(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return code_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, with their counts."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"), per_lang=2000)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding. A deviation that no bigint holds is null."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of every document after mixing the sources: doc_id, source, pass, target_weight and place."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "source", "mix.*")


def graded_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected.

    The labels give the grades: 0 toxic, 1 poor, 2 good; a label that leaves the
    grade open is not used. The model is fitted on at most
    ``ordinal_quality.MAX_TRAINING_ROWS`` of them. If they hold fewer than two
    grades, documents get no grade and none is selected.
    """
    documents = read_table(spark, data_dir, "documents")
    return select_by_grade(documents, read_table(spark, data_dir, "labels"))


def select_by_grade(documents: DataFrame, labels: DataFrame) -> DataFrame:
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = F.when(toxic == 1, 0).when((toxic == 0) & (quality == 0), 1).when((toxic == 0) & (quality == 1), 2)
    graded = labels.select("doc_id", grade.alias("grade")).dropna()
    sample = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(ordinal_quality.MAX_TRAINING_ROWS)
    texts = documents.select("doc_id", "text")
    try:
        model = ordinal_quality.fit(texts.join(F.broadcast(sample), "doc_id"))
    except ordinal_quality.TooFewGrades:
        none = F.lit(None).cast("double")
        return texts.select("doc_id", none.alias("expected_grade"), none.alias("tail_probability"), F.lit(False).alias("selected"))
    return ordinal_quality.grade_texts(texts, model).withColumn("selected", ordinal_quality.selected())


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages found earlier, and the SHA-256 of the others."""
    return substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document.

    ``base_failed`` marks texts that are too short or repeat too many of their
    words; ``kept`` also asks that no single repeat is too long.
    """
    return repetition.repetition_figures(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        repetition.too_short_or_repeated().alias("base_failed"), repetition.keeps_text().alias("kept"), "longest_repeat",
    )


def id_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and return place, length and checksum of each.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 of the ids as little-endian unsigned 32-bit integers.
    """

    def checksums(texts: pa.ListArray) -> pa.Array:
        ids, ends = texts.values.to_numpy().astype("<u4"), texts.offsets.to_numpy().tolist()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in pairwise(ends)], pa.int64())

    path = run_dir(spark, "token-ids")
    documents = read_table(spark, data_dir, "documents")
    id_files.write_id_files(documents, path, tokenizer_path(id_files.TOKENIZER_FILE))
    return id_files.read_id_files(spark, path, checksums).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.col("summary").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again.

    Columns: doc_id, n_tokens with the end id, ids_sha256 of the decimal ids
    joined by spaces, decoded_sha256 of the decoded text.
    """
    model = tokenizer_path(piece_encoding.MODEL_FILE)
    return piece_encoding.encode_texts(read_table(spark, data_dir, "documents"), model, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
