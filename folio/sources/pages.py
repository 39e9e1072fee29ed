"""Page extraction: file bytes to one text row per page, through a plugged parser.

An extractor is a function ``bytes -> list[str]`` returning the text of each
page in order.  It raises for an unreadable file and may return ``None`` for a
page that failed.  Extraction runs in ``mapInPandas`` over Arrow batches of
file rows, so the parser is imported once per Python worker.  Output rows:
``path, page_in_file, text, error``; a failed page keeps its number with
``error`` set, an unreadable file gives one row with NULL ``page_in_file``.

An extractor made of two steps (``PagedExtractor``) can deal the pages of one
file to many tasks: cutting a file into pages is cheap, reading them is not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

PAGE_SCHEMA = "path string, page_in_file int, text string, error string"

PACKED = b"Z"

Extractor = Callable[[bytes], list]


@dataclass(frozen=True)
class PagedExtractor:
    """``cut`` gives the bytes of each page of a file, ``read`` the text of one page; both give None for a failed page."""

    cut: Callable[[bytes], list[bytes | None]]
    read: Callable[[bytes], str | None]

    def __call__(self, data: bytes) -> list[str | None]:
        return [None if page is None else self.read(page) for page in self.cut(data)]


def _utf8_page(page: bytes) -> str | None:
    try:
        return page.decode("utf-8")
    except UnicodeDecodeError:
        return None


#: Extractor for plain-text files whose pages are separated by form feeds. A page that is not valid UTF-8 fails on its own.
form_feed_pages = PagedExtractor(lambda data: data.split(b"\x0c"), _utf8_page)


def pdf_pages(data: bytes) -> list[str | None]:
    """Extractor for PDF files, through the optional ``pypdf`` package."""
    try:
        import io

        from pypdf import PdfReader
    except ImportError as exc:  # the PDF parser is an optional dependency
        raise RuntimeError("pypdf is not installed; plug in another extractor") from exc
    reader = PdfReader(io.BytesIO(data))
    out: list[str | None] = []
    for page in reader.pages:
        try:
            out.append(page.extract_text() or "")
        except Exception:
            out.append(None)
    return out


class _PlainPdf:
    """The objects of a PDF file that holds them uncompressed, found through its cross-reference table."""

    def __init__(self, data: bytes):
        end = re.search(rb"startxref\s+(\d+)\s+%%EOF\s*$", data[-64:])
        table = re.compile(rb"xref\s+0 (\d+)\s+").match(data, int(end[1])) if end else None
        if not data.startswith(b"%PDF-") or table is None:
            raise ValueError("not a complete PDF file with a plain cross-reference table")
        first, entry = table.end(), 20  # bytes of an entry, the offset in its first ten
        self.offsets = [int(data[first + entry * i : first + entry * i + 10]) for i in range(int(table[1]))]
        self.data = data
        self.trailer = data[first + entry * len(self.offsets) :]

    def follow(self, source: bytes, key: bytes) -> tuple[bytes, int]:
        """The object that ``key`` refers to in ``source``: its dictionary, and where its stream would begin."""
        number = int(re.search(rb"/" + key + rb"\s+(\d+)\s+\d+\s+R", source)[1])
        return self.read(number)

    def read(self, number: int) -> tuple[bytes, int]:
        end = re.compile(rb">>\s*(?:endobj|stream\r?\n)").search(self.data, self.offsets[number])
        return self.data[self.offsets[number] : end.start()], end.end()

    def page_content(self, number: int) -> bytes:
        """The content stream of a page as it is stored, after one byte that tells whether it is packed."""
        head, start = self.follow(self.read(number)[0], b"Contents")
        content = self.data[start : start + int(re.search(rb"/Length\s+(\d+)", head)[1])]
        return (PACKED if b"/FlateDecode" in head else b" ") + content


def _pdf_page_text(page: bytes) -> str | None:
    """The text that a content stream shows, or None if it is damaged or shows text in a way that is not read here."""
    try:
        content = zlib.decompress(page[1:]) if page[:1] == PACKED else page[1:]
    except zlib.error:
        return None
    # Text shown from arrays, hex strings or nested brackets, or by the quote operators.
    rest = re.sub(rb"\(((?:[^\\()]|\\.)*+)\)(\s*Tj)?", lambda s: b" " if s[2] else b"()", content, flags=re.DOTALL)
    if re.search(rb"[)>\]]\s*(?:T[jJ]\b|['\"])", rest):
        return None
    shown = re.finditer(rb"\(((?:[^\\()]|\\.)*+)\)\s*Tj|T\*", content, re.DOTALL)
    return "".join("\n" if s[1] is None else _pdf_string(s[1]) for s in shown)


def _pdf_string(raw: bytes) -> str:
    """A literal PDF string in WinAnsi codes, with its escapes resolved."""
    named = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}

    def resolve(escape: re.Match) -> bytes:
        code = escape[1]
        return bytes([int(code, 8) & 255]) if code.isdigit() else named.get(code, code)

    return re.sub(rb"\\([0-7]{1,3}|.)", resolve, raw, flags=re.DOTALL).decode("cp1252", "replace")


def _cut_pdf(data: bytes) -> list[bytes | None]:
    pdf = _PlainPdf(data)
    tree, _ = pdf.follow(pdf.follow(pdf.trailer, b"Root")[0], b"Pages")
    out: list[bytes | None] = []
    for kid in re.findall(rb"(\d+)\s+\d+\s+R", re.search(rb"/Kids\s*\[(.*?)\]", tree, re.DOTALL)[1]):
        try:
            out.append(pdf.page_content(int(kid)))
        except (TypeError, IndexError):  # missing entry, unknown object
            out.append(None)
    return out


#: Extractor for simple PDF files, without another package. It reads files with plain objects and literal strings, as report
#: writers make them; plug in ``pdf_pages`` for others. A page that cannot be read in full fails on its own.
plain_pdf_pages = PagedExtractor(_cut_pdf, _pdf_page_text)


def _file_pages(extractor: Callable[[bytes], list], column: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What ``extractor`` gives for each page, in ``column``; a failed page or file has an error instead."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    pages = extractor(bytes(content) if content is not None else b"")
                except Exception as exc:
                    rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                rows += [(path, i, page, _page_error(i, page)) for i, page in enumerate(pages, start=1)]
            out = pd.DataFrame(rows, columns=["path", "page_in_file", column, "error"])
            out["page_in_file"] = out["page_in_file"].astype("Int32")
            yield out

    return run


def _page_error(number: int, page: object) -> str | None:
    return f"page {number}: could not be extracted" if page is None else None


def _read_pages(read: Callable[[bytes], str | None]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [None if page is None else read(bytes(page)) for page in batch["page"]]
            numbers = batch["page_in_file"].astype("Int32")
            errors = [error or _page_error(number, text) for number, text, error in zip(numbers, texts, batch["error"])]
            yield pd.DataFrame({"path": batch["path"], "page_in_file": numbers, "text": texts, "error": errors})

    return run


def extract_pages(files: DataFrame, extractor: Extractor = form_feed_pages, parts: int | None = None) -> DataFrame:
    """One row per page of each ``(path, content)`` row, numbered from 1.

    Files are independent, so extraction scales with their number.  With
    ``parts`` and a ``PagedExtractor``, files are only cut into pages first; the
    pages are then dealt to so many tasks and read there, so that a single large
    file keeps all of them busy.  That moves each file's bytes once.
    """
    rows = files.select("path", "content")
    if parts is None or not isinstance(extractor, PagedExtractor):
        return rows.mapInPandas(_file_pages(extractor, "text"), PAGE_SCHEMA)
    cut = rows.mapInPandas(_file_pages(extractor.cut, "page"), "path string, page_in_file int, page binary, error string")
    return cut.repartition(parts, "path", "page_in_file").mapInPandas(_read_pages(extractor.read), PAGE_SCHEMA)


def split_errors(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good pages, error rows): a failed page or file never removes the others."""
    good = pages.where(pages["error"].isNull() & pages["page_in_file"].isNotNull())
    bad = pages.where(pages["error"].isNotNull()).select("path", "page_in_file", "error")
    return good, bad
