"""License notices in texts made up for the tests."""

import time

import numpy as np
import pytest

from folio.llm.license_scan import HEADERS, NOTICES, NoticeIndex, align, find_notices, known_licenses


def matched_words(template, text, start, band):
    """Matched words of all best alignments near the diagonal, cell by cell: 4 a match, -1 a changed, missing or extra word."""
    row = dict.fromkeys(range(-band, band + 1), (0, {0}))
    for i, word in enumerate(template):
        new = {}
        for k in sorted(row):
            at = start + i + k
            same = 0 <= at < len(text) and text[at] == word
            ways = [(row[k][0] + (4 if same else -1), {m + same for m in row[k][1]})]
            ways += [(way[0] - 1, way[1]) for way in (row.get(k + 1), new.get(k - 1)) if way]
            top = max(score for score, _ in ways)
            new[k] = top, set().union(*(matched for score, matched in ways if score == top))
        row = new
    top = max(score for score, _ in row.values())
    return set().union(*(matched for score, matched in row.values() if score == top))


@pytest.mark.parametrize("seed", range(60))
def test_alignments_are_as_good_as_the_best_of_all(seed):
    random = np.random.default_rng(seed)
    template = random.integers(0, 6, random.integers(4, 30))
    text = np.delete(np.insert(template, random.integers(0, len(template), 3), 9), random.integers(0, len(template), 2))
    text[random.integers(0, len(text), 2)] = 8
    start, band, n = int(random.integers(-2, 4)), int(random.integers(1, 5)), len(template)
    place = np.array([start]), np.array([0]), np.array([len(text)])
    matched, first, last = align(template, text, *place, band, n)[:, 0]
    assert matched in matched_words(template.tolist(), text.tolist(), start, band)
    assert last - first + 1 >= matched and {text[first], text[last]} <= set(template.tolist())
    assert align(template, text, *place, band, n - int(matched))[0, 0] == matched


def test_every_full_text_is_found_quickly():
    index = NoticeIndex(known_licenses())
    for name, known in known_licenses().items():
        for text in known:
            data = f"Some words. {text} More.".encode()
            started = time.process_time()
            found = index.search(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
            assert [(index.names[m[1]], m[2], m[4]) for m in found] == [(name, 2, len(index.templates[found[0][1]]))]
            assert time.process_time() - started < 2


def test_notices_are_found_with_their_spans(spark):
    rows = [
        (1, "Some words. " + NOTICES["MIT"] + " More."),
        (2, "licensed under the\nAPACHE license; version 2.0"),
        (3, "This work is licensed under the new GNU General Public License, version 3"),
        (4, NOTICES["CC-BY-4.0"] + "\n" + NOTICES["CC-BY-NC-4.0"]),
        (5, "the license under which nothing is released"),
        (6, None), (7, ""), (1, "Some words. " + NOTICES["MIT"] + " More."),
    ]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.start_word, r.end_word, r.matched_words) for r in found) == [
        (1, "MIT", 2, 7, 5), (1, "MIT", 2, 7, 5), (2, "Apache-2.0", 0, 8, 8), (3, "GPL-3.0-only", 0, 13, 12),
        (4, "CC-BY-4.0", 0, 6, 6), (4, "CC-BY-NC-4.0", 6, 13, 7),
    ]


def test_changed_words_lower_the_coverage(spark):
    text = NOTICES["BSD-3-Clause"].replace("binary", "other").replace("with or", "or")
    row = find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.license == "BSD-3-Clause" and 0.85 < row.coverage < 1


def test_one_changed_word_does_not_hide_a_short_notice(spark):
    rows = [(1, "Released under an MIT License"), (2, "Licensed under a CC BY 4.0"), (3, "Released under the old License")]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [(1, "MIT", 0.8), (2, "CC-BY-4.0", 1), (3, "MIT", 0.8)]


def test_headers_and_full_texts_are_told_apart(spark):
    texts = [(name, text) for name, known in known_licenses().items() for text in known]
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General " \
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your " \
        "option) any later version."
    texts += [("GPL-3.0-or-later", "# " + gpl), ("Apache-2.0", HEADERS["Apache-2.0"].replace("this file", "these files"))]
    rows = [(f"{i} {name}", f"Some words. {text} More.") for i, (name, text) in enumerate(texts)]
    found = find_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((i, i.split()[1]) for i, _ in rows)
    assert {"MIT", "ISC", "BSD-2-Clause", "AGPL-3.0-only", "Unlicense"} <= {r.license for r in found}


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
