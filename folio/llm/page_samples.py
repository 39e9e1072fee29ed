"""Labelled pages to train main-text extraction on.

The pages are made up: common layouts, filled with words without a meaning. The
attribute ``data-label`` says whether a block and what it holds are main text (1)
or not (0).
"""

from __future__ import annotations

import random

# Names that sites give to blocks beside the main text.
OTHER_NAMES = (
    "ad ads advert advertisement ad-slot banner-ad sponsored promo promotion sidebar side-bar rail widget menu main-menu navbar "
    "nav-links navigation topbar toolbar site-header page-header masthead footer site-footer page-footer bottom legal copyright "
    "cookie-notice cookie-banner consent gdpr privacy notice site-notice alert announcement disclaimer popup modal overlay "
    "newsletter subscribe signup login search-form related related-posts recommended more-stories trending popular share social "
    "breadcrumbs pagination pager tags author-box comments comment-list comment reader-comments discussion replies reply responses "
    "feedback respond skip-link"
).split()
MAIN_NAMES = (
    "content main-content page-content post post-body post-content entry entry-content article article-body article-text "
    "story story-body text body-text main blog-post articleBody"
).split()
OTHER_TAGS = "nav nav header footer footer aside aside form".split()
ROLES = "navigation complementary banner contentinfo search alert dialog".split()


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        letters = "aeioubcdfglmnprstéü"
        return " ".join(
            "".join(self.rng.choices(letters, k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(least, most))
        ).capitalize()

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 16) + self.rng.choice("....!?") for _ in range(self.rng.randint(1, most)))

    def links(self) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.rng.randint(1, 8))]
        return self.rng.choice([" | ".join(items), "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"])

    def other(self) -> str:
        """A block that is no main text: known by its tag, its name or its role."""
        body = self.rng.choice([
            lambda: self.sentences(3), lambda: f"<p>{self.sentences(5)}</p>", self.links, self.links,
            lambda: f"<h3>{self.words(1, 4)}</h3><p>{self.sentences(4)}</p>",
            lambda: f"<h3>{self.words(1, 4)}</h3>{self.links()}",
            lambda: "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.sentences(5)}</p></div>" for _ in range(3)),
        ])()
        kind = self.rng.random()
        if kind < 0.3:
            return f'<{(tag := self.rng.choice(OTHER_TAGS))} data-label="0">{body}</{tag}>'
        if kind < 0.4:
            return f'<div role="{self.rng.choice(ROLES)}" data-label="0">{body}</div>'
        tag, key = self.rng.choice(["div", "div", "section", "ul", "p"]), self.rng.choice(["class", "class", "id"])
        if tag in ("ul", "p"):
            body = self.sentences(3) if tag == "p" else f"<li>{self.sentences(2)}</li>"
        return f'<{tag} {key}="{self.rng.choice(OTHER_NAMES)}" data-label="0">{body}</{tag}>'

    def block(self) -> str:
        return self.rng.choice([
            *[lambda: f"<p>{self.sentences(8)}</p>"] * 6,
            lambda: f"<p>{self.sentences(60)}</p>",
            lambda: f"<p>{self.words(1, 3)}.</p>",
            lambda: f"<p>{self.words(1, 12)}</p>",
            lambda: f"<h2>{self.words(1, 6)}</h2>",
            lambda: f"<p><b>{self.sentences(5)}<br>",
            lambda: f'<p>{self.sentences(3)} <a href="/y">{self.words(1, 5)}</a> {self.sentences(2)}</p>',
            lambda: f'<p><a href="/y">{self.words(1, 5)}</a></p>',
            lambda: "<ul>" + "".join(f"<li>{self.words(1, 12)}</li>" for _ in range(self.rng.randint(1, 6))) + "</ul>",
            lambda: f"<blockquote><p>{self.sentences(3)}</p></blockquote>",
            lambda: f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>",
            lambda: f"<figure><img src=x><figcaption>{self.words(2, 9)}</figcaption></figure>",
            lambda: f"<pre>{self.words(3, 20)}</pre>",
            lambda: f"<div>{self.sentences(6)}</div>",
            lambda: f"<section><h3>{self.words(1, 4)}</h3><p>{self.sentences(6)}</p></section>",
        ])()

    def main(self) -> str:
        if self.rng.random() < 0.15:  # blocks right on the page
            return "".join(self.block().replace(">", ' data-label="1">', 1) for _ in range(self.rng.choice([1, 2, 4, 8])))
        parts = [self.rng.choice(["", f"<h1>{self.words(1, 9)}</h1>", f"<header><h1>{self.words(1, 9)}</h1></header>"])]
        for _ in range(self.rng.choice([1, 2, 4, 8, 16])):
            parts.append(self.block())
            if self.rng.random() < 0.06:
                parts.append(self.other())
        name = self.rng.choice(MAIN_NAMES)
        start, end = self.rng.choice([
            *[("<article", "</article>")] * 4, ("<main", "</main>"), (f'<div class="{name}"', "</div>"),
            (f'<div id="{name}"', "</div>"), (f'<section class="{name}"', "</section>"), ("<div", "</div>"),
            (f'<article class="{name}"', "</article>"),
        ])
        return f'{start} data-label="1">{"".join(parts)}{end}'

    def page(self) -> str:
        before = "".join(self.other() for _ in range(self.rng.randint(0, 4)))
        after = "".join(self.other() for _ in range(self.rng.randint(0, 4)))
        start, end = self.rng.choice([
            ("", ""), ("", ""), ("<div>", "</div>"), ('<div class="wrapper">', "</div>"), ("<main>", "</main>"),
            ("<table><tr><td>", "</td></tr></table>"),
        ])
        around = self.rng.random() < 0.5
        middle = f"{start}{before}{self.main()}{after}{end}" if around else f"{before}{start}{self.main()}{end}{after}"
        return f"<html><head><title>x</title></head><body>{middle}</body></html>"


def labelled_pages(n: int, seed: int = 12) -> list[str]:
    """``n`` labelled pages, the same for equal seeds."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(n)]
