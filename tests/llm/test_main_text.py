"""Main text of pages laid out in many ways; all pages are made up for the test."""

import pytest

from nearbands.llm.main_text import ElementModel, labelled_pages, page_text

ONE = "The river rose overnight and by morning the lower road could not be used any more."
TWO = "Two families had to leave their houses, the council said, but nobody was hurt."
TEXT = f"<h1>Flood</h1><p>{ONE}</p><p>{TWO}</p>"
FOUND = f"Flood\n{ONE}\n{TWO}"
MENU = "<nav><ul><li><a>Start</a></li><li><a>About</a></li></ul></nav>"
END = "<footer><p>Some rights reserved</p></footer>"


@pytest.fixture(scope="module")
def model():
    return ElementModel(labelled_pages())


PAGES = {
    "head without an end": (f"<html><head><title>T</title><meta name=x><body>{MENU}<article>{TEXT}</article>{END}", FOUND),
    "neither head end nor body": (f"<head><title>T</title><style>p {{}}</style><article>{TEXT}</article>", FOUND),
    "unknown declaration": (f"<body>{MENU}<article><![foo[ x ]]>{TEXT}</article></body>", FOUND),
    "story by id": (f'<body>{MENU}<div id="story">{TEXT}</div>{END}</body>', FOUND),
    "wrapper without a name": (f"<body>{MENU}<div>{TEXT}</div>{END}</body>", FOUND),
    "unknown name": (f'<body>{MENU}<div class="xk31">{TEXT}</div>{END}</body>', FOUND),
    "header and footer inside": (f"<body>{MENU}<article><header><h1>Flood</h1></header><p>{ONE}</p><p>{TWO}</p><footer>Filed under water</footer></article></body>", FOUND),
    "sidebar and form inside": (f"<body><article>{TEXT}<aside><p>More about rivers</p></aside><form><p>Write to us</p><input></form></article>{END}</body>", FOUND),
    "paragraph of one link": (f"<body>{MENU}<article>{TEXT}<p><a href=x>The full report of the council</a></p></article></body>", f"{FOUND}\nThe full report of the council"),
    "comment without an end": (f"<body><article>{TEXT}<!-- x </article>", FOUND),
    "comment with tags": (f"<body><article>{TEXT}<!-- <p>old</p> --></article>{END}</body>", FOUND),
    "readers' comments": (f'<body><main>{TEXT}</main><section id="comments"><p>{TWO} I saw it too, and took some pictures.</p></section></body>', FOUND),
    "table layout": (f"<body><table><tr><td><ul><li><a>Start</a></li><li><a>News</a></li></ul></td><td class=text>{TEXT}</td></tr></table></body>", FOUND),
    "references": ("<body><article><h1>A &amp; B</h1><p>caf&eacute;&nbsp;&#8212; " + ONE + "</p></article></body>", f"A & B\ncafé — {ONE}"),
    "no text": ("<body><script>var x = '<p>';</script></body>", ""),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(model, name):
    html, text = PAGES[name]
    assert page_text(html, model) == text.strip()


@pytest.mark.parametrize("html", ["<", "<!", "<![", "<!--", "<!-->x", "<![CDATA[x]]>", "<!DOCTYPE", "<a b='", "</", "&#xFFFFFFFF;", "&#0;", "<p " * 3000, "<div>" * 5000 + "x", "\0<\0p>"])
def test_broken_markup_raises_no_error(model, html):
    page_text(html, model)
    page_text(f"<body><article>{TEXT}{html}", model)
