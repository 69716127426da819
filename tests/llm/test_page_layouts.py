"""Main text of hand-written pages in layouts that the training pages do not know. All texts are made up."""

import time

import pytest

from ledgerlens.llm import page_text

LEAD = "The river rose by two metres on Monday night, and the lower bridge was closed."
MORE = "Crews worked until dawn to clear the driftwood that had piled up against its pillars."
LAST = "The council expects it to open again within a week."
STORY = f"<p>{LEAD}</p><p>{MORE}</p><p>{LAST}</p>"
MENU = '<li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/login">Log in</a></li>'
WHOLE = f"{LEAD} {MORE} {LAST}"

LAYOUTS = {
    "lead named like a header": (f'<main><h1>Flood</h1><p class="header-text">{LEAD}</p><p>{MORE}</p></main>', f"Flood {LEAD} {MORE}"),
    "menu without a telling name": (f'<div id="mw-head"><ul>{MENU}</ul></div><div id="content"><h1>Flood</h1>{STORY}</div>', f"Flood {WHOLE}"),
    "table layout": (f'<table><tr><td><a href="/">Home</a><br><a href="/news">News</a><br><a href="/x">Sport</a></td><td><h1>Flood</h1>{STORY}</td></tr></table>', f"Flood {WHOLE}"),
    "text parted by a script": ("<article><h1>Flood</h1><p>The ri<script>x</script>ver rose by two metres on Monday.</p></article>", "Flood The river rose by two metres on Monday."),
    "image within a word": ("<article><h1>Flood</h1><p>The ri<img src='i.png'>ver rose by two metres on Monday.</p></article>", "Flood The river rose by two metres on Monday."),
    "body without any element": (f"<body><h1>Flood</h1>{STORY}</body>", f"Flood {WHOLE}"),
    "main and footer": (f"<nav>{MENU}</nav><main><h1>Flood</h1>{STORY}</main><footer><p>All rights reserved.</p></footer>", f"Flood {WHOLE}"),
    "advert inside": (f'<article><h1>Flood</h1><p>{LEAD}</p><div class="ad-slot"><p>Buy two boots and pay for one.</p></div><p>{MORE}</p></article>', f"Flood {LEAD} {MORE}"),
    "comments below": (f'<article><h1>Flood</h1>{STORY}</article><div id="comments"><div class="comment"><p>I saw it from my window, what a night.</p></div></div>', f"Flood {WHOLE}"),
    "comments inside": (f'<main><article><h1>Flood</h1>{STORY}<section class="comments"><p>I saw it from my window, what a night.</p></section></article></main>', f"Flood {WHOLE}"),
    "cookie notice first": (f'<div class="cookie-banner"><p>We use cookies to make this site better for you.</p><button>Accept</button></div><article><h1>Flood</h1>{STORY}</article>', f"Flood {WHOLE}"),
    "sign-up form inside": (f'<article><h1>Flood</h1><p>{LEAD}</p><form><p>Get our letter every morning.</p><input name="m"><button>Join</button></form><p>{MORE}</p></article>', f"Flood {LEAD} {MORE}"),
    "sidebar before the text": (f'<div id="sidebar"><h3>Weather</h3><p>Rain until the evening, then clear.</p></div><div class="content"><h1>Flood</h1>{STORY}</div>', f"Flood {WHOLE}"),
    "aside inside": (f"<article><h1>Flood</h1><p>{LEAD}</p><aside><p>Read also: ten bridges of the north.</p></aside><p>{MORE}</p></article>", f"Flood {LEAD} {MORE}"),
    "links in a paragraph": (f'<article><h1>Flood</h1><p>{LEAD} See <a href="/m">the map</a> for closed roads.</p></article>', f"Flood {LEAD} See the map for closed roads."),
    "list in the text": (f"<article><h1>Flood</h1><p>{LEAD}</p><ul><li>Mill Lane is closed.<li>Dock Road is open.</ul></article>", f"Flood {LEAD} Mill Lane is closed. Dock Road is open."),
    "paragraphs left open": (f"<div class=article><h1>Flood</h1><p>{LEAD}<p>{MORE}</div><footer>Imprint", f"Flood {LEAD} {MORE}"),
    "link left open": (f'<nav><a href="/">Home</nav><main><h1>Flood</h1>{STORY}</main>', f"Flood {WHOLE}"),
    "deep wrappers": ("<div>" * 30 + f'<div class="post-content"><h1>Flood</h1>{STORY}</div>' + "</div>" * 30, f"Flood {WHOLE}"),
    "header inside the article": (f'<header><a href="/">The Daily</a></header><article><h1>Flood</h1>{STORY}</article>', f"Flood {WHOLE}"),
    "share links below the text": (f'<article><h1>Flood</h1>{STORY}<div class="social-share"><a href="#">Post</a><a href="#">Mail</a></div></article>', f"Flood {WHOLE}"),
    "quotation": (f"<article><h1>Flood</h1><p>{LEAD}</p><blockquote>It was loud.</blockquote></article>", f"Flood {LEAD} It was loud."),
    "only a menu": (f"<nav><ul>{MENU}</ul></nav>", ""),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_main_text_of_layout(name):
    html, expected = LAYOUTS[name]
    assert page_text.main_text(f"<html><head><title>Flood</title></head>{html}</html>", page_text.trained_model()) == expected


def test_nested_pages_take_linear_time():
    model = page_text.trained_model()
    for page in (
        "<div class='x{i}'>a", "<div>a</section>", "<b>a</i>", "<i><div><b>a</i>", "<a>a", "<li><p>a", "<table><tr><td>a",
    ):
        html = "".join(page.replace("{i}", str(i)) for i in range(40_000))
        start = time.process_time()
        page_text.main_text(html, model)
        assert time.process_time() - start < 10, page


def test_new_elements_end_open_ones():
    blocks = page_text.leaf_blocks("<ul><li class=a><p>1<li class=b>2</ul><table><tr class=c><td class=d>3<tr><td>4</table>")
    named = [(b.text, [f for f in b.features if "named" in f]) for b in blocks]
    assert named == [("1", ["named a"]), ("2", ["named b"]), ("3", ["named c", "named d"]), ("4", [])]
