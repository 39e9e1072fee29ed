"""Vector expressions: cosine similarity, zero fallback and JSON text forms.

Vectors are ``array<float>`` columns.  Similarities accumulate in double from
the stored 32-bit values.  When the other side is a literal query vector the
dot product is unrolled into plain arithmetic, which whole-stage code
generation compiles; column-to-column forms use higher-order functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_TYPE = "array<float>"


def _sum(terms: list[Column]) -> Column:
    # Balanced tree keeps generated code shallow for long vectors.
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def _clamp(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))


def norm_sq(v: Column, dim: int) -> Column:
    """Squared length of a vector known to hold ``dim`` elements."""
    return _sum([F.get(v, i).cast("double") * F.get(v, i).cast("double") for i in range(dim)])


def dot_literal(v: Column, q: Sequence[float]) -> Column:
    return _sum([F.get(v, i).cast("double") * F.lit(float(x)) for i, x in enumerate(q)])


def is_zero(v: Column) -> Column:
    """True for a vector whose elements are all zero (NULL for a NULL vector)."""
    return F.forall(v, lambda x: x == F.lit(0.0))


def cosine_to(v: Column, q: Sequence[float]) -> Column:
    """Cosine similarity of each vector to the literal query vector ``q``.

    NULL when ``v`` is NULL or either vector has zero length; clamped to [-1, 1].
    A vector of another length than ``q`` raises an error instead of padding.
    """
    q = [float(x) for x in q]
    dim = len(q)
    q_norm = math.sqrt(sum(x * x for x in q))
    if dim == 0:
        raise ValueError("query vector is empty")
    vn2 = norm_sq(v, dim)
    sim = dot_literal(v, q) / (F.sqrt(vn2) * F.lit(q_norm if q_norm > 0 else 1.0))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.size(v) != F.lit(dim), F.raise_error(F.lit(f"vector length differs from the query's {dim}")).cast("double"))
        .when((vn2 == 0) | F.lit(q_norm == 0), F.lit(None).cast("double"))
        .otherwise(_clamp(sim))
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two vector columns of equal length, in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"), lambda acc, x: acc + x
    )


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two vector columns; NULL for NULL or zero vectors.

    Vectors of unequal length raise an error.
    """
    na = dot(a, a)
    nb = dot(b, b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(F.size(a) != F.size(b), F.raise_error(F.lit("vectors of unequal length")).cast("double"))
        .when((na == 0) | (nb == 0), F.lit(None).cast("double"))
        .otherwise(_clamp(dot(a, b) / (F.sqrt(na) * F.sqrt(nb))))
    )


def cosine_dim(a: Column, b: Column, dim: int) -> Column:
    """Cosine similarity of two vector columns that both hold ``dim`` elements (unrolled)."""
    d = _sum([F.get(a, i).cast("double") * F.get(b, i).cast("double") for i in range(dim)])
    na = norm_sq(a, dim)
    nb = norm_sq(b, dim)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((F.size(a) != F.lit(dim)) | (F.size(b) != F.lit(dim)), F.raise_error(F.lit("vectors of unequal length")).cast("double"))
        .when((na == 0) | (nb == 0), F.lit(None).cast("double"))
        .otherwise(_clamp(d / (F.sqrt(na) * F.sqrt(nb))))
    )


def zero_vector(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def with_zero_fallback(v: Column, dim: int) -> Column:
    """The vector, or ``dim`` zeros where it is missing."""
    return F.coalesce(v, zero_vector(dim))


def to_json_text(v: Column) -> Column:
    """JSON array text of a vector; NULL stays NULL.

    Spark prints each float with the shortest digits that parse back to the same
    32-bit value, so the text round-trips exactly.
    """
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(v))


# Possessive quantifiers never go back, so long arrays need no deep stack.
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# A JSON array of one or more JSON numbers, with optional white space.
JSON_NUMBER_ARRAY = rf"^\s*+\[\s*+{_NUMBER}(?:\s*+,\s*+{_NUMBER})*+\s*+\]\s*+$"


def parse_vector(text: Column) -> Column:
    """Vector text to ``array<float>``: NULL unless it is a JSON array of finite numbers.

    The text must hold one or more JSON numbers and nothing else (no null, NaN
    or nested values); each number is rounded to the nearest 32-bit float.
    """
    parsed = F.from_json(text, "array<double>")
    finite = F.forall(parsed, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(3.4028234663852886e38)))
    ok = text.rlike(JSON_NUMBER_ARRAY) & parsed.isNotNull() & finite
    return F.when(ok, F.transform(parsed, lambda x: x.cast("float"))).otherwise(F.lit(None).cast(VECTOR_TYPE))


def vector_text_valid(text: Column) -> Column:
    """True when vector text is NULL, empty, or a valid JSON number array."""
    blank = text.isNull() | (text == "")
    return blank | parse_vector(text).isNotNull()
