"""Collocations against a direct count of all phrases."""

import random
import re
from collections import Counter

from folio.llm.collocations import find_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows: list[tuple], per_lang: int, min_count: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= f[part]}
        ranked = []
        for p in frequent.keys() - covered:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_lang], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def found(spark, rows: list[tuple], per_lang: int, min_count: int) -> list[tuple]:
    table = spark.createDataFrame([(*row, "other", 7) for row in rows], "lang string, text string, phrase string, n int")
    result = find_collocations(table.repartition(5), per_lang, min_count)
    assert result.columns == COLUMNS
    return sorted(tuple(r) for r in result.collect())


def test_equals_a_direct_count(spark):
    rng = random.Random(4)
    words = ["a", "A", "b", "c", "é", "É", "ab", "a\x00", "a\x01", "\x01", "\x02b", "日本", "-", " ", "\x1f"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "!", " ; "]
    rows = [
        (rng.choice(["en", "en", "en", "de", "", "x\x00y", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(size)))
        for size in [0, 1, 2, 3, 5000] + [60] * 150
    ]
    rows += [("en", None), (None, None), ("en", ""), ("fr", " .\t"), ("one", "a b c")] + rows[-3:] * 2
    expected = plain_collocations(rows, 40, 5)
    assert len({r[0] for r in expected}) >= 5
    assert found(spark, rows, 40, 5) == expected


def test_common_pairs_and_ties(spark):
    rows = [("en", "x y " * 3000), ("en", "x y. p q, q p; " * 20), ("und", "x y " * 4), (None, "x y " * 9)]
    assert found(spark, rows, 2000, 10) == plain_collocations(rows, 2000, 10)


def test_empty_table(spark):
    assert found(spark, [], 10, 2) == []
