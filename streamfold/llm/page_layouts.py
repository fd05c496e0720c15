"""Labelled web pages for training: common page layouts filled with made-up words.

A layout says where sites put their article and what surrounds it. The words carry no meaning,
so the labeller can only learn from structure, names of containers and the look of a text.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Containers of the main text.
ARTICLE = ("<article>", "<main>", '<main id="content">', '<div class="article-body">',
           '<div class="post-content">', '<div class="entry-content">', '<div id="main-content">',
           '<section class="story">', '<div class="content">', '<article class="post">')
#: Containers of everything else, each with how its text looks.
AROUND = {
    "<nav>": "menu", '<div class="menu">': "menu", '<ul class="navigation">': "menu",
    '<div class="breadcrumbs">': "menu", '<div id="nav-bar">': "menu", '<header class="site-header">': "short",
    "<header>": "menu", '<div class="header">': "short", '<div class="topbar">': "short",
    "<footer>": "sentence", '<div class="footer">': "menu", '<div id="footer-links">': "menu",
    "<aside>": "sentence", '<div class="sidebar">': "menu", '<div id="side-widget">': "sentence",
    '<aside class="related">': "menu", '<div class="related-posts">': "menu",
    '<div class="ad">': "sentence", '<div class="ads">': "short", '<div class="advert">': "sentence",
    '<div class="advertisement">': "sentence", '<div class="sponsored">': "sentence",
    '<div class="promo-banner">': "sentence", '<div class="cookie-notice">': "sentence",
    '<div class="cookie-consent">': "paragraphs", '<div class="notice">': "sentence",
    '<div id="gdpr-popup">': "paragraphs", '<div class="alert">': "sentence", '<form>': "short",
    '<form class="newsletter-signup">': "sentence", '<form class="subscribe">': "sentence",
    '<div class="login-form">': "short", '<div class="search">': "short",
    '<div class="share-buttons">': "menu", '<div class="social">': "menu", '<div class="tags">': "menu",
    '<div class="comments">': "paragraphs", '<section id="comments">': "paragraphs",
    '<ol class="comment-list">': "paragraphs", '<div class="comment">': "sentence",
    '<article class="comment">': "paragraphs", '<div class="reviews-replies">': "paragraphs",
    '<div class="pagination">': "menu", '<div class="copyright">': "sentence",
    '<div class="disclaimer">': "sentence",
}
#: What may also stand inside the article's own container without belonging to it.
INSIDE = ('<div class="ad">', '<aside>', '<div class="share-buttons">', '<div class="related-posts">',
          '<div class="advertisement">', '<form class="newsletter-signup">', '<div class="comments">',
          '<section id="comments">', '<div class="promo-banner">', '<nav>', '<footer>', '<div class="notice">')


class Writer:
    """Writes made-up text and remembers which blocks are main text."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main: set[str] = set()

    def words(self, low: int, high: int) -> str:
        letters = self.random
        return " ".join("".join(letters.choice("aeioulnrstdmk") for _ in range(letters.randint(2, 9)))
                        for _ in range(letters.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 9).capitalize() + self.random.choice(("", f", {self.words(2, 6)}"))
                        + "." for _ in range(self.random.randint(low, high)))

    def look(self, kind: str) -> str:
        if kind == "menu":
            return "".join(f'<li><a href="/{k}">{self.words(1, 2)}</a></li>'
                           for k in range(self.random.randint(2, 7)))
        if kind == "short":
            return f"<p>{self.words(1, 5)}</p>"
        if kind == "sentence":
            return self.sentences(1, 3)
        return "".join(f"<p>{self.sentences(1, 6)}</p>" for _ in range(self.random.randint(1, 4)))

    def around(self, opening: str) -> str:
        return f"{opening}{self.look(AROUND[opening])}</{opening[1:-1].split()[0]}>"

    def article(self) -> str:
        """Heading, paragraphs, and now and then a list, a quotation, a table or something foreign."""
        opening = self.random.choice(ARTICLE)
        parts = [("h1", self.words(2, 10))] if self.random.random() < 0.8 else []
        for _ in range(self.random.choice((1, 2, 3, 5, 8, 12))):
            tag = self.random.choice(("p",) * 9 + ("h2", "li", "blockquote", "td", "pre"))
            short = tag in ("h2", "td", "li") or self.random.random() < 0.15
            text = self.words(1, 6) + self.random.choice(("", ".")) if short else self.sentences(1, 8)
            parts.append((tag, text))
        self.main.update(text for _, text in parts)
        blocks = [f"<{tag}>{text}</{tag}>" for tag, text in parts]
        for _ in range(self.random.choice((0, 0, 0, 1, 2))):
            blocks.insert(self.random.randint(1, len(blocks)), self.around(self.random.choice(INSIDE)))
        return f"{opening}{''.join(blocks)}</{opening[1:-1].split()[0]}>"

    def page(self) -> str:
        """A page: some surroundings, the article, more surroundings, at times in a wrapper."""
        openings = list(AROUND)
        before, after = ("".join(self.around(opening) for opening in self.random.sample(
            openings, self.random.randint(1, 4))) for _ in range(2))
        body = before + self.article() + after
        if self.random.random() < 0.4:
            body = f'<div class="{self.random.choice(("wrapper", "container", "page", "layout"))}">{body}</div>'
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int, seed: int) -> Iterator[tuple[str, set[str]]]:
    """Pages, each with the texts of the blocks that are its main text."""
    for k in range(count):
        writer = Writer(seed * 1_000_003 + k)
        yield writer.page(), writer.main
