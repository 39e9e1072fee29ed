"""HTML pages as trees of blocks: the elements that lay out a page, and the runs of text in them."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "audio button canvas iframe math noscript object script select style svg template textarea title video".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An element of the first kind ends an open one of the second kind, unless one of the third kind lies between them.
_CELL = ({"td", "th"}, {"table"})
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": _CELL, "th": _CELL, "tr": ({"tr"}, {"table"}),
}
TEXT = "#text"
MOST_OPEN = 512  # as in browsers, blocks nested deeper than this lie next to each other
LABEL = "data-label"


@lru_cache(maxsize=1 << 14)
def name_words(*names: str | None) -> tuple[str, ...]:
    """The words of an element's class, id and role, in singular and lower case."""
    found = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(n for n in names if n)[:1000])
    return tuple(dict.fromkeys(w.lower().removesuffix("s") for w in found))


class PageTree(HTMLParser):
    """Blocks of one page in page order, each after its parent.

    ``tags``, ``names``, ``parents`` and ``labels`` describe all blocks; runs of text
    have the tag ``#text``, their words in ``texts`` and how many of their
    characters are links in ``links``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.labels = ["body"], [()], [-1], [-1]
        self.texts: dict[int, str] = {}
        self.links: dict[int, int] = {}
        self._open: list[tuple[str, int]] = [("body", 0)]
        self._unseen: list[str] = []
        self._run: list[str] = []
        self._anchors = self._linked = 0
        self.feed(html)
        self.close()
        self._end_run()

    def _add(self, tag: str, names: tuple[str, ...], label: str | None = None) -> int:
        parent = self._open[-1][1]
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.labels.append(self.labels[parent] if label is None else int(label))
        return len(self.tags) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            block = self._add(TEXT, ())
            self.texts[block], self.links[block] = text, self._linked
        self._run, self._linked = [], 0

    def _close(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            if tag == self._unseen[-1]:
                self._unseen.append(tag)
        elif tag in UNSEEN:
            self._unseen.append(tag)
        elif tag == "a":
            self._anchors = 1
        elif tag == "br":
            self._run.append(" ")
        elif tag in BLOCKS and tag != "body":
            self._end_run()
            self._anchors = 0
            self._close({"p"}, {"table", "td", "th"})
            if tag in ENDS:
                self._close(*ENDS[tag])
            found = dict(attrs)
            names = name_words(found.get("class"), found.get("id"), found.get("role"), found.get("itemprop")) if attrs else ()
            block = self._add(tag, names, found.get(LABEL))
            if tag not in VOID and len(self._open) < MOST_OPEN:
                self._open.append((tag, block))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in UNSEEN:  # only drawings close themselves
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[-1]:
                self._unseen.pop()
        elif tag == "a":
            self._anchors = 0
        elif tag in BLOCKS:
            self._end_run()
            self._close({tag}, {"table"} if tag in ("td", "th", "tr", "li", "p") else frozenset())

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            if self._anchors:
                self._linked += len(data)
