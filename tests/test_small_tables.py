"""Browsing, statistics, ingestion and merging on a few rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from folio.operators import browse, embed, stats, table
from folio.sources import files

LONG = "x" * 101
FIRST, LAST = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 31, 23, 59, 59, 999999)
NOW = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (1, "Infants feed.", 100, "handbook_part1.pdf", [1.0, 0.0], FIRST, FIRST),
        (2, LONG, 201, "handbook_part2.pdf", None, LAST, LAST),
        (3, "Feeding é", 100, "notes_part2.txt", [0.0, 0.0], LAST + dt.timedelta(microseconds=1), LAST),
        (4, "Infants feed.", None, None, None, FIRST - dt.timedelta(microseconds=1), FIRST),
    ]
    return spark.createDataFrame(rows, table.CORPUS_SCHEMA)


@pytest.fixture(scope="module")
def store(spark):
    """A manifest with a repeated, a missing and an unlisted file, the stored files, and their pages."""
    manifest = [(1, "/s/a.pdf", 10), (2, "/s/b.pdf", None), (3, "/s/A.pdf", 0), (4, "/s/a.pdf", -1)]
    listing = [("/s/a.pdf", 5), ("/s/b.pdf", 7), ("/s/c.pdf", 9)]
    raw_pages = [
        ("/s/a.pdf", 1, " some\ntext ", None), ("/s/a.pdf", 1, " some\ntext ", None), ("/s/a.pdf", 2, None, "bad"),
        ("/s/a.pdf", 2, None, "bad"), ("/s/b.pdf", 1, "42\n", None), ("/s/b.pdf", None, None, "unreadable"),
        ("/s/c.pdf", 1, "other", None), ("/s/c.pdf", 2, None, "bad"),
    ]
    return (
        spark.createDataFrame(manifest, "file_order int, path string, page_offset int"),
        spark.createDataFrame(listing, "path string, length bigint"),
        spark.createDataFrame(
            [(*page, FIRST) for page in raw_pages],
            "path string, page_in_file int, text string, error string, extracted_at timestamp",
        ),
    )


def ids(rows):
    return sorted(r["id"] for r in rows.collect())


def values(rows):
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_filters_include_their_ends_and_never_match_null(corpus):
    assert ids(browse.page_range(corpus, 100, 200)) == [1, 3]
    assert ids(browse.source_like(corpus, "%part2%")) == [2, 3]
    assert ids(browse.source_like(corpus, "notes_part_.txt")) == [3]
    assert ids(browse.created_range(corpus)) == [1, 2]


def test_browsing_is_in_page_order(corpus):
    assert [r.id for r in browse.browse_pages(corpus, 100, 201, "%part%").collect()] == [1, 3, 2]


def test_previews(corpus):
    previews = {r.id: r.preview for r in browse.text_preview(corpus, 100).collect()}
    assert previews == {1: "Infants feed.", 2: "x" * 100 + "...", 3: "Feeding é", 4: "Infants feed."}
    head = [(r.id, r.preview, r.has_embedding) for r in browse.head_by_id(corpus, 2, 7).collect()]
    assert head == [(1, "Infants...", True), (2, "xxxxxxx...", False)]


def test_search_view(corpus):
    row = browse.search_view(corpus).where("id = 3").first()
    assert "embedding" not in row.asDict() and (row.text_length, row.text_preview) == (9, "Feeding é")
    assert [(x.lexeme, x.positions) for x in row.text_vector] == [("feed", [1]), ("é", [2])]


def test_counts(corpus):
    assert stats.total_records(corpus).first()[0] == 4
    assert tuple(stats.embedding_coverage(corpus).first()) == (4, 2, 2)
    assert [tuple(r) for r in stats.source_stats(corpus).collect()] == [
        ("handbook_part1.pdf", 1, 100, 100, 13), ("handbook_part2.pdf", 1, 201, 201, 101), ("notes_part2.txt", 1, 100, 100, 9),
        (None, 1, None, None, 13),
    ]
    summary = stats.run_summary(corpus).first()
    assert tuple(summary) == (4, 2, ["handbook_part1.pdf", "handbook_part2.pdf", "notes_part2.txt"])


def test_column_profile(corpus):
    profile = {r.attname: (r.n_distinct, r.null_frac, r.correlation) for r in stats.column_profile(corpus).collect()}
    assert profile["id"] == (4, 0, 1)
    assert profile["text"] == (3, 0, pytest.approx(0))  # ids in text order: 3, 1, 4, 2
    assert profile["page_number"] == (2, 0.25, pytest.approx(0.5))  # ids in page order: 1, 3, 2


def test_missing_vectors_become_zeros(corpus):
    rows = {r.id: (r.embedding, r.fallback) for r in embed.embed_fallback(corpus, 2).collect()}
    assert rows == {1: ([1, 0], False), 2: ([0, 0], True), 3: ([0, 0], False), 4: ([0, 0], True)}


def test_manifest_against_the_store(store):
    manifest, listing, _ = store
    assert values(files.manifest_scan(manifest, listing).select("file_order", "path", "page_offset", "length")) == [
        (1, "/s/a.pdf", 10, 5), (2, "/s/b.pdf", 0, 7), (4, "/s/a.pdf", -1, 5)
    ]
    assert [found for _, _, found in values(files.manifest_audit(manifest, listing))] == [True, True, False, True]
    assert values(files.storage_footprint(listing, manifest)) == [("listed", 2, 12), ("total", 3, 21), ("unlisted", 1, 9)]


def test_the_latest_accepted_change_wins(spark, corpus):
    early, late = dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 2)
    changes = [
        (1, 1, "early", early), (2, 1, "late", late), (2, 1, "late", late), (5, 1, "late, higher number", late),
        (6, 1, None, late + dt.timedelta(days=1)), (4, 9, "new row", early),
    ]
    feed = spark.createDataFrame(
        [(n, row, text, 7, "c.pdf", None, at, at) for n, row, text, at in changes],
        "change_id bigint, id bigint, text string, page_number int, source_file string, embedding array<float>, "
        "changed_at timestamp, received_at timestamp",
    )
    merged = {r.id: (r.text, r.page_number, r.created_at, r.updated_at) for r in table.merge_changes(corpus, feed, NOW).collect()}
    assert merged.pop(1) == ("late, higher number", 7, FIRST, NOW)
    assert merged.pop(9) == ("new row", 7, NOW, NOW)
    assert merged == {r.id: (r.text, r.page_number, r.created_at, r.updated_at) for r in corpus.where("id > 1").collect()}
