"""Labelled web pages to train text extraction on.

Pages are put together by rule from common layouts, with made-up words, so which text
is content is known. They cover articles with and without their own element, and
menus, notices, adverts, forms, comments and the like around and inside them.
"""

from __future__ import annotations

import random

#: Elements that hold an article.
ARTICLES = [
    "<article>", "<main>", '<main role="main"><article>', '<div class="content">', '<div id="main-content">', '<section class="post">',
    '<div class="entry-content">', '<article class="post-body">', '<div class="article-text">', '<div class="story">', "<article><div>",
    "<div>", '<table><tr><td width="80%">', '<div id="bodyContent">', '<div class="page-body text">',
]
#: Other parts of a page, with {} for their text.
OTHERS = [
    "<nav><ul><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li><li><a>{}</a></li></ul></nav>", '<ul class="menu"><li><a href="/">{}</a><li><a>{}</a></ul>',
    "<header><p>{}</p></header>", '<header><h1>{}</h1><nav><a href="/">{}</a></nav></header>', '<div class="header">{}</div>', '<div role="navigation"><a>{}</a></div>',
    "<footer>{}</footer>", "<footer><p>{}</p><ul><li><a>{}</a></li></ul></footer>", '<div id="footer"><p>{}</p></div>',
    "<aside><h3>{}</h3><p>{}</p></aside>", '<div class="sidebar"><h2>{}</h2><p>{}</p></div>', '<div class="widget related-posts"><p>{}</p><a href="/x">{}</a></div>',
    '<div class="ad">{}</div>', '<div class="ads advert"><p>{}</p></div>', '<div class="advertisement">{}</div>', '<section class="sponsored promo"><p>{}</p></section>', '<div class="banner">{}</div>',
    '<div class="notice">{}</div>', '<div class="cookie-notice"><p>{}</p><button>{}</button></div>', '<div id="consent" role="alert">{}</div>', '<div class="alert"><p>{}</p></div>',
    "<form><label>{}</label><input name='q'><button>{}</button></form>", '<form class="newsletter subscribe"><p>{}</p><button>{}</button></form>', '<div class="login form"><p>{}</p></div>',
    '<div class="comments"><h3>{}</h3><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></div>', '<section id="comments"><p>{}</p><p>{}</p></section>',
    '<ol class="comment-list"><li><p>{}</p></li></ol>', '<div class="replies reply"><p>{}</p></div>', '<div class="share social"><a>{}</a><a>{}</a></div>', '<div class="breadcrumbs breadcrumb"><a>{}</a></div>',
    '<div id="top"><ul><li><a href="/">{}</a></li><li><a href="/l">{}</a></li><li><a href="/r">{}</a></li></ul></div>', '<div><a href="/">{}</a> | <a href="/b">{}</a><br><a href="/c">{}</a></div>',
    '<table><tr><td><a href="/">{}</a><br><a href="/b">{}</a><br><a href="/c">{}</a></td></tr></table>', "<ul><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li><li><a href='/c'>{}</a></li><li><a href='/d'>{}</a></li></ul>",
]
#: Names that paragraphs carry anywhere on a page, so that they tell nothing.
TEXT_NAMES = "text lead intro header-text top-note comment-like ad-free footer-style share-price menu-card form-letter notice-board sidebar-free content body small".split()
#: Parts of an article, with {} for their text.
PARTS = [
    "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>", "<pre>{}</pre>", "<p><b>{}</b><br>{}</p>", "<figure><figcaption>{}</figcaption></figure>", '<p><a href="/y">{}</a></p>',
]


def sample_pages(count: int = 400, seed: int = 11) -> list[tuple[str, set[str]]]:
    """Pages as HTML, each with the set of its blocks that are content."""
    rng, pages, number = random.Random(seed), [], 0

    def filled(part: str, content: set[str] | None = None) -> str:
        nonlocal number
        while "{}" in part:
            number += 1  # makes every text of a page its own
            size = rng.choice([0, 1, 3, 8, 20, 60])
            text = " ".join([f"W{number}", *("w" * rng.randint(1, 9) for _ in range(size))]) + rng.choice(["", ".", "."])
            if content is not None:
                content.add(text)
            part = part.replace("{}", text, 1)
        return part.replace("<p>", f'<p class="{rng.choice(TEXT_NAMES)}">') if rng.random() < 0.2 else part

    def other() -> str:
        """Another part of a page, at times with its text in paragraphs of its own."""
        part = rng.choice(OTHERS)
        if rng.random() < 0.5:
            part = part.replace(">{}</div>", "><p>{}</p><p>{}</p></div>").replace("<label>{}</label>", "<p>{}</p>").replace(">{}</footer>", "><p>{}</p></footer>")
        return filled(part)

    for _ in range(count):
        content: set[str] = set()
        opening = rng.choice(ARTICLES)
        closing = "".join(f"</{tag.split()[0].rstrip('>')}>" for tag in reversed(opening.split("<")[1:]))
        inside = [filled("<h1>{}</h1>", content)] + [filled(rng.choice(PARTS), content) for _ in range(rng.randint(1, 9))]
        for _ in range(rng.choice([0, 1, 2, 4])):
            inside.insert(rng.randint(1, len(inside)), other())
        before, after = ("".join(other() for _ in range(rng.randint(0, 4))) for _ in range(2))
        pages.append((f"<html><head><title>t</title></head><body>{before}{opening}{''.join(inside)}{closing}{after}</body></html>", content))
    return pages
