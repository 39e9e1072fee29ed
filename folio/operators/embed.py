"""Embedding chunks with a plugged encoder.

Two kinds of encoder plug in:

* ``HashingEncoder``: signed feature hashing of the chunk's words
  (Weinberger et al., 2009), L2-normalised, one numpy matrix per Arrow
  batch.  It measures word overlap, not meaning; a text without words gets
  the zero vector.
* ``PandasEncoder``: any Python model behind a factory, applied by an
  iterator Pandas UDF over Arrow batches; the factory runs once per Python
  worker and the model is reused for every batch.  A batch that fails is
  retried row by row and only the failing rows get zero vectors, so results do
  not depend on how rows are batched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import text as textfn
from folio.functions import vectors

_MODELS: dict[str, Callable[[list[str]], np.ndarray]] = {}


def _worker_model(key: str, factory: Callable[[], Callable[[list[str]], np.ndarray]]) -> Callable[[list[str]], np.ndarray]:
    """The model of an encoder in this Python worker; functions that call this share the module's table."""
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


class HashingEncoder:
    """Signed hashing of lower-cased non-stop words into ``dim`` buckets, L2-normalised.

    Runs as an iterator Pandas UDF: each Arrow batch of chunk texts is
    tokenised with the analyser's token pattern and accumulated into a numpy
    matrix, so the per-word work is a dictionary lookup and an add.
    """

    def __init__(self, dim: int = 32, seed: int = 42):
        self.dim = dim
        self.seed = seed

    def column(self, text: Column) -> Column:
        dim, seed = self.dim, self.seed
        stop = frozenset(textfn.STOP_WORDS)

        @F.pandas_udf("array<float>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import regex
            import xxhash

            token = regex.compile(r"[\p{L}\p{N}]+")
            cache: dict[str, tuple[int, float]] = {}
            for texts in batches:
                out = np.zeros((len(texts), dim), dtype=np.float64)
                for r, t in enumerate(texts):
                    if t is None:
                        continue
                    for w in token.findall(t.lower()):
                        if w in stop:
                            continue
                        hit = cache.get(w)
                        if hit is None:
                            h = xxhash.xxh64_intdigest(w.encode("utf-8"), seed)
                            hit = (h % dim, 1.0 if (h >> 63) == 0 else -1.0)
                            if len(cache) < 1_000_000:
                                cache[w] = hit
                        out[r, hit[0]] += hit[1]
                norms = np.linalg.norm(out, axis=1, keepdims=True)
                norms[norms == 0] = 1.0
                yield pd.Series(list((out / norms).astype(np.float32)))

        return encode(text)


def _encode_items(model: Callable, items: list[str], dim: int) -> list[tuple[np.ndarray | None, str | None]]:
    """(vector, error) of each text; when the batch fails, every text is tried alone."""

    def encode(texts: list[str]) -> np.ndarray:
        out = np.asarray(model(texts), dtype=np.float32)
        if out.shape != (len(texts), dim):
            raise ValueError("encoder returned a wrong shape")
        if not np.isfinite(out).all():
            raise ValueError("encoder returned a number that is not finite")
        return out

    try:
        return [(vector, None) for vector in encode(items)]
    except Exception as exc:
        if len(items) == 1:
            return [(None, f"{type(exc).__name__}: {exc}")]
        return [_encode_items(model, [text], dim)[0] for text in items]


class PandasEncoder:
    """A Python model ``encode(list[str]) -> array (n, dim)``, built once per worker by ``factory``."""

    def __init__(self, factory: Callable[[], Callable[[list[str]], np.ndarray]], dim: int):
        self.factory = factory
        self.dim = dim
        self.key = uuid.uuid4().hex

    def outcome(self, text: Column) -> Column:
        """struct<embedding, error>: the vector of each text, or why it has none."""
        factory, dim, key = self.factory, self.dim, self.key

        @F.pandas_udf("embedding array<float>, error string")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _worker_model(key, factory)
            for texts in batches:
                found = _encode_items(model, texts.fillna("").tolist(), dim) if len(texts) else []
                yield pd.DataFrame(found, columns=["embedding", "error"])

        return encode(text)

    def column(self, text: Column) -> Column:
        """The vector of each text, ``dim`` zeros where the model fails."""
        return vectors.with_zero_fallback(self.outcome(text)["embedding"], self.dim)


def hashing_model(dim: int = 32) -> Callable[[], Callable[[list[str]], np.ndarray]]:
    """Factory of a small numpy model: hashed word counts, L2-normalised."""

    def factory():
        import zlib

        def model(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float64)
            for r, t in enumerate(texts):
                for w in t.lower().split():
                    h = zlib.crc32(w.encode("utf-8"))
                    out[r, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            norms[norms == 0] = 1.0
            return (out / norms).astype(np.float32)

        return model

    return factory


def embed(chunks: DataFrame, encoder=None, text_col: str = "text", out_col: str = "embedding") -> DataFrame:
    """``chunks`` plus one vector per row from ``encoder`` (hashing by default)."""
    encoder = encoder or HashingEncoder()
    return chunks.withColumn(out_col, encoder.column(F.col(text_col)))


def embed_fallback(corpus: DataFrame, dim: int = 32) -> DataFrame:
    """Stored vectors, with ``dim`` zeros where a vector is missing."""
    return corpus.select(
        "id",
        vectors.with_zero_fallback(F.col("embedding"), dim).alias("embedding"),
        F.col("embedding").isNull().alias("fallback"),
    )


def needs_vector(embedding: Column) -> Column:
    """True for a missing or empty vector and for the all-zero fallback."""
    return embedding.isNull() | F.coalesce(vectors.is_zero(embedding), F.lit(False))


def encode_missing(corpus: DataFrame, encoder: PandasEncoder) -> DataFrame:
    """``text, embedding, error`` for each distinct text of the rows that need a vector."""
    texts = corpus.where(needs_vector(F.col("embedding")) & F.col("text").isNotNull()).select("text").distinct()
    return texts.select("text", encoder.outcome(F.col("text")).alias("_o")).select("text", "_o.embedding", "_o.error")


def fill_missing(corpus: DataFrame, encoded: DataFrame, now: Column) -> DataFrame:
    """The corpus with the vectors of ``encoded`` in the rows that need one; all other rows as they are."""
    needy = needs_vector(F.col("embedding"))
    new = encoded.where(F.col("error").isNull()).select("text", F.col("embedding").alias("_new"))
    filled = corpus.where(needy).join(new, "text", "left").select(
        *(
            F.coalesce("_new", c).alias(c)
            if c == "embedding"
            else F.when(F.col("_new").isNotNull(), now).otherwise(F.col(c)).alias(c)
            if c == "updated_at"
            else F.col(c)
            for c in corpus.columns
        )
    )
    return corpus.where(~needy).unionByName(filled)
