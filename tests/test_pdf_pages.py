"""Text of simple PDF files, which the tests write themselves."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio.sources.pages import extract_pages, plain_pdf_pages


def make_pdf(streams, order=None):
    """A PDF file with one page per (content, filter) pair, listed in ``order``."""
    kids = " ".join(f"{3 + 2 * i} 0 R" for i in (order or range(len(streams))))
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", f"<< /Type /Pages /Kids [{kids}] >>".encode()]
    for i, (content, kind) in enumerate(streams):
        objects.append(f"<< /Type /Page /Parent 2 0 R /Contents {4 + 2 * i} 0 R >>".encode())
        objects.append(f"<< /Length {len(content)} {kind} >>\nstream\n".encode() + content + b"\nendstream")
    out, offsets = b"%PDF-1.4\n", []
    for number, body in enumerate(objects, start=1):
        offsets.append(len(out))
        out += f"{number} 0 obj\n".encode() + body + b"\nendobj\n"
    entries = "".join(f"{at:010d} 00000 n \n" for at in offsets)
    table = f"xref\n0 {len(objects) + 1}\n0000000000 65535 f \n{entries}trailer\n<< /Root 1 0 R >>\nstartxref\n{len(out)}\n%%EOF\n"
    return out + table.encode()


PLAIN = (rb"BT (a \(b\) \\ \351) Tj T* (endobj >>) Tj ET", "")
PACKED = (zlib.compress("BT (dose 5 µg) Tj ET".encode("cp1252")), "/Filter /FlateDecode")
DAMAGED = (b"no deflate data", "/Filter /FlateDecode")


def test_pages_in_listed_order():
    assert plain_pdf_pages(make_pdf([PLAIN, PACKED, (b"BT ET", "")], [1, 2, 0])) == ["dose 5 µg", "", "a (b) \\ é\nendobj >>"]


def test_pages_with_other_text_operators_fail():
    shown = [b"[(do) -20 (se)] TJ", b"<646f7365> Tj", b"(dose) '", b"0 0 (dose) \"", b"(a (b) c) Tj"]
    pages = [(b"BT (first) Tj " + s + b" ET", "") for s in shown]
    assert plain_pdf_pages(make_pdf([*pages, PLAIN])) == [None] * len(shown) + ["a (b) \\ é\nendobj >>"]


def test_the_pages_of_one_file_are_read_by_many_tasks(spark):
    pages = [(f"BT (page {i}) Tj ET".encode(), "") for i in range(200)]
    files = spark.createDataFrame([("large.pdf", make_pdf(pages))], "path string, content binary")
    rows = extract_pages(files, plain_pdf_pages, parts=8).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.page_in_file, r.text) for r in rows) == [(i + 1, f"page {i}") for i in range(200)]
    shares = Counter(r.task for r in rows)
    assert len(shares) == 8 and max(shares.values()) < 50


@pytest.mark.parametrize("parts", [None, 3])
def test_failures_stay_with_their_page_or_file(spark, parts):
    whole = make_pdf([PACKED, DAMAGED, PLAIN])
    files = {"ok.pdf": whole, "cut.pdf": whole[:-40], "empty.pdf": b"", "note.pdf": b"plain words"}
    rows = extract_pages(spark.createDataFrame(list(files.items()), "path string, content binary"), plain_pdf_pages, parts).collect()
    assert [r.error for r in rows if r.page_in_file == 2] == ["page 2: could not be extracted"]
    got = {(r["path"], r["page_in_file"]): (r["text"], r["error"] is not None) for r in rows}
    assert len(rows) == len(got) and got == {
        ("ok.pdf", 1): ("dose 5 µg", False),
        ("ok.pdf", 2): (None, True),
        ("ok.pdf", 3): ("a (b) \\ é\nendobj >>", False),
        **{(name, None): (None, True) for name in ("cut.pdf", "empty.pdf", "note.pdf")},
    }
