"""The main text of web pages, by a tree-structured graphical model of their elements.

Every element is content or not.  What it looks like (tag, words of its class
and id, length of its text, share of links) depends on that state, and its
state depends on that of its parent.  Messages passed from the leaves to the
root and back give each element's probability of being content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html li main nav ol p pre section summary table td th tr ul".split()
)
_UNSEEN = frozenset("head title script style template noscript iframe svg button select textarea".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_SPACE = re.compile(r"\s+")

#: Parts of the pages made up for training: what an article is wrapped in, what it consists
#: of, and what stands around it or, cut out of it, inside it.
_WRAPPERS = [
    "article", "main", "div", "section", "td", 'div class="content"', 'div id="story"', 'div class="post-body"', 'div class="entry text"',
    'div id="article" class="main"', 'article class="post"', 'section class="chapter"', 'div role="main"', 'article id="page"',
]
_LONG = "A sentence of the text that tells what happened, and then goes on with more of it. "
_PARTS = [
    f"<p>{2 * _LONG}</p>", f"<p>{6 * _LONG}</p>", "<p>Short.</p>", f"<h2>Part</h2><p>{_LONG}<b>Strong</b> words.</p>",
    f"<p>{_LONG}<a>a link</a> {_LONG}</p>", "<p><a>A paragraph that is one link</a></p>", "<p><a>Read the whole report</a></p>", "<ul><li>point one</li><li>and <a>point two</a></li></ul>",
    f"<blockquote><p>{_LONG}</p></blockquote>", "<table><tr><td>1</td><td>two</td></tr></table>", "<pre>x = 1</pre>",
    "<figure><img><figcaption>What the picture shows</figcaption></figure>", f"<div>{3 * _LONG}</div>", f"<section><h2>More</h2><p>{4 * _LONG}</p></section>",
    f"<div><div><p>{3 * _LONG}</p></div></div>", "<ol><li>First do this, then that</li><li>Done</li></ol>", "<dl><dt>Word</dt><dd>What it means</dd></dl>",
]
_AROUND = [
    "<nav><ul><li><a>Home</a></li><li><a>News</a></li><li><a>Sport</a></li></ul></nav>", '<div class="ad">Buy one now.</div>',
    '<div class="advert promo sponsored"><p>Subscribe today</p></div>', "<aside><p>Also of interest to readers today</p></aside>",
    '<aside class="related"><h3>Related</h3><ul><li><a>One</a></li><li><a>Two</a></li></ul></aside>',
    '<form><p>Sign up for our letter</p><label>Name</label><input></form>', '<form class="search"><input></form>',
    '<div class="cookie notice banner"><p>We use cookies to improve this site. You can accept or reject them here.</p></div>',
    '<div class="share social"><a>Share</a> <a>Send</a></div>', '<div class="sidebar"><h3>Popular</h3><ul><li><a>One</a></li></ul></div>',
    f'<section class="comments" id="comments"><h3>Comments</h3><div class="comment reply"><p>{2 * _LONG}</p></div><div class="comment"><p>I liked it.</p></div></section>',
    f'<div id="comments"><article class="comment"><p>{3 * _LONG}</p></article><ol><li><p>{_LONG}</p></li></ol></div>',
    "<footer><p>All rights reserved</p><a>Imprint</a></footer>", '<div class="footer copyright"><p>Contact</p></div>',
    '<ul class="menu breadcrumbs"><li><a>Top</a></li><li><a>Here</a></li></ul>', '<div class="newsletter signup"><p>Get our best stories by mail every week.</p></div>',
]
_SITE_HEADERS = ["", "<header><a>Logo</a><p>The site</p></header>", '<div class="site-header"><a>Logo</a></div>', '<header id="top"><nav><a>A</a><a>B</a></nav></header>']


def labelled_pages() -> list[str]:
    """Pages that combine the parts in many ways; ``data-main`` marks content, ``data-other`` what is cut out of it."""
    pages, other = [], [part.replace(">", " data-other>", 1) for part in _AROUND]
    for i, wrapper in enumerate(_WRAPPERS):
        for j in range(8):
            k = 8 * i + j
            head = ["<h1>Title</h1>", "<header><h1>A longer title</h1><p>By somebody</p></header>", "<h1>Title</h1><h2>Below it</h2>", ""][k % 4]
            own = [_PARTS[(k * 5 + n * 3) % len(_PARTS)] for n in range(1 + k % 6)] + [_PARTS[k % 2]]
            for n in range(k % 4):
                own.insert((k + 2 * n) % (len(own) + 1), other[(k + 5 * n) % len(other)])
            article = f"<{wrapper} data-main>{head}{''.join(own)}</{wrapper.split()[0]}>"
            around = [_AROUND[(k * 7 + n) % len(_AROUND)] for n in range(4)]
            body = f"{_SITE_HEADERS[k % 4]}{around[0]}{around[1]}{article}{around[2]}{around[3]}"
            if k % 5 > 2:
                body = f'<div class="{["page", "wrapper", "container"][k % 3]}">{body}</div>'
            pages.append(f"<body>{body}</body>")
    return pages


class _Element:
    __slots__ = ("tag", "attrs", "parent", "block", "chars", "link_chars", "title", "unseen")

    def __init__(self, tag: str, attrs: dict, parent: _Element | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        #: The block that the element is or lies in; only blocks are labelled.
        self.block = self if parent is None or tag in _BLOCK else parent.block
        self.chars = self.link_chars = 0
        self.title = tag == "h1"  # is or holds one
        self.unseen = tag in _UNSEEN or (parent is not None and parent.unseen)


class _Page(HTMLParser):
    """Elements in page order, each after its parent, and the pieces of text with their element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("html", {}, None)]
        self.texts: list[tuple[_Element, str]] = []
        self.open = [self.elements[0]]
        self.feed(html)
        self.close()
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.title |= element.title
            element.parent.link_chars += element.chars if element.tag == "a" else element.link_chars

    # Markup that is broken or unknown is skipped the way browsers do it.
    def parse_comment(self, i: int, report: bool = True) -> int:
        end = self.rawdata.find("-->", i + 2)
        return len(self.rawdata) if end < 0 else end + 3

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def _leave_head(self) -> None:
        """What does not belong into a head ends it, with or without an end tag."""
        for k, element in enumerate(self.open):
            if element.tag == "head":
                del self.open[k:]
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _IN_HEAD:
            self._leave_head()
        if tag in _VOID:
            self.texts.append((self.open[-1], " "))
            return
        if tag in _BLOCK:
            # A block ends an open paragraph, and a list item the one before it.
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == "p" or self.open[k].tag == tag == "li":
                    del self.open[k:]
                    break
                if self.open[k].tag in _BLOCK:
                    break
        element = _Element(tag, dict(attrs), self.open[-1])
        self.elements.append(element)
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._leave_head()
        element = self.open[-1]
        if not element.unseen:
            self.texts.append((element, data))
            element.chars += len(data.strip())


    def blocks(self) -> list[_Element]:
        return [element for element in self.elements if element.block is element and not element.unseen]


def _features(element: _Element) -> list[str]:
    names = f"{element.attrs.get('class') or ''} {element.attrs.get('id') or ''} {element.attrs.get('role') or ''}"
    links = 4 * element.link_chars // element.chars if element.chars else 0
    return [
        f"tag {element.tag}{' with title' * element.title}", f"links {links}", f"length {min(element.chars, 4000).bit_length() // 3}",
        *(f"name {w}" for w in set(re.findall(r"[a-z]+", names.lower()))),
    ]


class ElementModel:
    """Log odds of the features, and how often a child shares its parent's state."""

    def __init__(self, pages: list[str]):
        counts = {True: Counter(), False: Counter()}
        total, moves = Counter(), Counter()
        for html in pages:
            state: dict[int, bool] = {}
            for element in _Page(html).blocks():
                above = element.parent is not None and state[id(element.parent.block)]
                state[id(element)] = own = "data-main" in element.attrs or above and "data-other" not in element.attrs
                total[own] += 1
                counts[own].update(_features(element))
                if element.parent is not None:
                    moves[above, own] += 1
        self.odds = {
            f: log((counts[True][f] + 0.5) / (total[True] + 1)) - log((counts[False][f] + 0.5) / (total[False] + 1))
            for f in counts[True] | counts[False]
        }
        self.move = {
            (a, b): (moves[a, b] + 0.5) / (moves[a, True] + moves[a, False] + 1) for a in (True, False) for b in (True, False)
        }

    def marginals(self, elements: list[_Element]) -> dict[int, float]:
        """Probability of being content for every block, by sum-product over the tree."""
        up: dict[int, list[float]] = {}
        sent: dict[int, tuple[float, float]] = {}
        for element in elements:
            likelihood = exp(max(-30.0, min(30.0, sum(self.odds.get(f, 0.0) for f in _features(element)))))
            up[id(element)] = [likelihood / (1 + likelihood), 1 / (1 + likelihood)]
        for element in reversed(elements[1:]):
            yes, no = up[id(element)]
            message = tuple(self.move[a, True] * yes + self.move[a, False] * no for a in (True, False))
            sent[id(element)] = message
            above = up[id(element.parent.block)]
            above[0] *= message[0]
            above[1] *= message[1]
            scale = above[0] + above[1]
            above[0], above[1] = above[0] / scale, above[1] / scale
        root = id(elements[0])
        belief = {root: up[root][0] * 0.05 / (up[root][0] * 0.05 + up[root][1] * 0.95)}
        for element in elements[1:]:
            above, message, (yes, no) = belief[id(element.parent.block)], sent[id(element)], up[id(element)]
            # The parent's belief without what this element itself told it.
            rest = (above / max(message[0], 1e-300), (1 - above) / max(message[1], 1e-300))
            a = yes * (rest[0] * self.move[True, True] + rest[1] * self.move[False, True])
            b = no * (rest[0] * self.move[True, False] + rest[1] * self.move[False, False])
            belief[id(element)] = a / (a + b)
        return belief


def page_text(html: str, model: ElementModel) -> str:
    """The blocks of content of a page in page order, one a line."""
    page = _Page(html)
    belief = model.marginals(page.blocks())
    blocks: list[tuple[int, list[str]]] = []
    for element, text in page.texts:
        if element.unseen or belief[id(element.block)] < 0.5:
            continue
        element = element.block
        if not blocks or blocks[-1][0] != id(element):
            blocks.append((id(element), []))
        blocks[-1][1].append(text)
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for _, parts in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The main text of every page: ``page_id, url, text``, one row per row of ``pages``.

    Null, empty and text-free pages give an empty text; nothing is cut off, and
    no markup raises an error.  Repeated rows give equal texts, an empty table
    no rows.  ``labelled`` are pages to learn from, marked like ``labelled_pages``.
    """
    model = ElementModel(labelled or labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html.as_py() or "", model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    rows = pages.select("page_id", "url", "html")
    kinds = {name: kind for name, kind in rows.dtypes}
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
