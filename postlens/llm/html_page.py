"""Parse an HTML page into a flat list of text nodes, with each element's span and subtree hash."""

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, compress

from xxhash import xxh3_64_intdigest

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""

# Matches comments, raw-text elements, tags and declarations. Only tags are captured.
_MARKUP = re.compile(
    rf"""<(?: !(?=--) .*? (?:-->|\Z)
        | (iframe|noscript|script|style|textarea|title) (?=[\s/>]) .*? (?:</\1[^>]*+>|\Z)
        | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES}) (?:>|\Z)
        | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)

# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# Void elements, block-level elements, and elements that implicitly close their siblings.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCKS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_ITEMS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th")}
_ITEMS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related replies share sidebar sponsor sponsored
    subscribe""".split()
)

# On pages without article markup, a block above this link density is treated as a menu.
_MAX_LINK_DENSITY = 0.8


@dataclass
class _Element:
    tag: str
    attributes: str
    start: int
    in_code: bool = False
    end: int = 0
    digest: int = 0
    n_chars: int = 0
    n_linked: int = 0
    holds_title: bool = False
    holds_prose: bool = False
    content: list[str] = field(default_factory=list)


class _TreeBuilder:
    """Parses tags in document order, closing unclosed elements roughly as a browser would."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.elements: list[_Element] = []
        self.root = _Element("", "", 0)
        self._stack = [self.root]
        self._blocks = [""]
        self._open = Counter()
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), attributes, bool(is_end_tag))
        self._add_text(html[position:])
        while len(self._stack) > 1:
            self._pop()

    def _add_text(self, text: str) -> None:
        if text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
            self.texts.append(text)
            if normalised := " ".join(text.split()):
                self._stack[-1].content.append(normalised)
                self._stack[-1].n_chars += len(normalised)

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if is_end_tag:
            self._close(tag)
        elif tag in _BLOCKS and tag != "br":
            self._close("p")
            while self._blocks[-1] in _ITEMS.get(tag, ()):
                self._close(self._blocks[-1])
        if tag in _BLOCKS:
            self.texts.append(" ")
        is_empty = tag in _VOID or (tag == "svg" and attributes.endswith("/"))
        if not is_end_tag and not is_empty:
            in_code = tag == "span" and bool(self._open["pre"] or self._open["code"])
            self._stack.append(_Element(tag, attributes, len(self.texts), in_code))
            # An empty placeholder gives the element a start index distinct from its first child's.
            self.texts.append("")
            self._blocks.append(tag if tag in _BLOCKS else self._blocks[-1])
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._stack.pop()
        parent = self._stack[-1]
        self._blocks.pop()
        self._open[element.tag] -= 1
        if element.n_chars or element.tag in ("article", "main"):
            element.end = len(self.texts)
            element.digest = xxh3_64_intdigest(
                "\0".join([element.tag, *element.content]).encode()
            )
            self.elements.append(element)
            parent.content.append(str(element.digest))
            parent.n_chars += element.n_chars
            parent.n_linked += (
                element.n_chars if element.tag == "a" else element.n_linked
            )
            parent.holds_title |= element.holds_title or element.tag in ("h1", "main")
            is_prose = (
                element.tag in _BLOCKS and not self._open["a"] and not _is_menu(element)
            )
            parent.holds_prose |= element.holds_prose or is_prose
        return element.tag


class Page:
    """A parsed HTML page that exposes its article text and block hashes.

    The article is taken from non-teaser `article` elements, falling back to `main` and then to the
    whole page, with boilerplate removed. A block's hash covers the tags and text in its subtree;
    its lowest bit is set if the block is inside an explicitly marked article.
    """

    def __init__(self, html: str):
        tree = _TreeBuilder(html)
        self._texts, elements = tree.texts, tree.elements
        boilerplate = [e for e in elements if _is_boilerplate(e, tree.root.n_chars)]
        in_boilerplate = self._covered(boilerplate)
        candidates = [e for e in elements if not in_boilerplate[e.start]]
        main_elements = [e for e in candidates if _is_main(e)]
        articles, teasers = self._sort_articles(
            [e for e in candidates if e.tag == "article"], main_elements
        )
        boilerplate += teasers
        content_roots = articles or main_elements
        in_article = self._covered(content_roots)
        blocks = [e for e in elements if e.tag in _BLOCKS]
        if not content_roots:
            boilerplate += [e for e in blocks if _is_site_header(e) or _is_menu(e)]
        self._furniture = boilerplate
        self._scope = in_article if content_roots else [1] * len(in_article)
        self.subtrees = [
            (e.digest >> 2 << 1 | (in_article[e.start] > 0), e) for e in blocks
        ]

    def text(self, template_hashes: Container[int] = ()) -> str:
        """Return the whitespace-normalised article text, excluding blocks in `template_hashes`."""
        template_blocks = [
            element for key, element in self.subtrees if key in template_hashes
        ]
        removed = self._covered(self._furniture + template_blocks)
        keep_mask = (
            in_scope and not is_removed
            for in_scope, is_removed in zip(self._scope, removed, strict=True)
        )
        return " ".join("".join(compress(self._texts, keep_mask)).split())

    def _sort_articles(
        self, articles: list[_Element], main_elements: list[_Element]
    ) -> tuple[list[_Element], list[_Element]]:
        """Split `articles` into this page's articles and teasers for other pages.

        A teaser has no title, and either consists mostly of links on a page that has prose or lies
        outside a longer `main` element.
        """
        in_main = self._covered(main_elements)
        n_main_chars = max((e.n_chars for e in main_elements), default=0)
        has_prose = any(e.holds_prose for e in articles + main_elements)
        page_articles, teasers = [], []
        for article in articles:
            is_aside = not in_main[article.start] and article.n_chars < n_main_chars
            is_teaser = not article.holds_title and (
                is_aside or (has_prose and _is_menu(article))
            )
            (teasers if is_teaser else page_articles).append(article)
        return page_articles, teasers

    def _covered(self, elements: Iterable[_Element]) -> list[int]:
        """Count how many of `elements` contain each text node."""
        deltas = [0] * (len(self._texts) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))


def _is_main(element: _Element) -> bool:
    return element.tag == "main" or bool(_MAIN_ROLE.search(element.attributes))


def _is_menu(element: _Element) -> bool:
    return (
        element.n_linked > _MAX_LINK_DENSITY * element.n_chars
        and not element.holds_prose
    )


def _is_site_header(element: _Element) -> bool:
    is_named_header = not element.holds_title and "header" in _tokenize_attributes(
        _parse_attributes(element)
    )
    return element.tag == "header" or is_named_header


def _parse_attributes(element: _Element) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(element.attributes)
    return {name.lower(): value.strip("\"'") for name, value in matches}


def _tokenize_attributes(
    attributes: dict[str, str], keys: Iterable[str] = ("class", "id")
) -> set[str]:
    values = " ".join(attributes.get(key, "") for key in keys)
    return set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", values)))


def _is_boilerplate(element: _Element, n_page_chars: int) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    # In syntax-highlighted code, a class such as `comment` is a token type, not boilerplate.
    if element.in_code or (not element.attributes and element.tag != "form"):
        return False
    attributes = _parse_attributes(element)
    style = attributes.get("style", "").replace(" ", "").lower()
    if (
        "hidden" in attributes
        or "display:none" in style
        or attributes.get("role") == "search"
    ):
        return True
    # The article or one of its wrappers may be a form or have a class such as `has-sidebar`.
    is_content_wrapper = element.tag == "article" or 2 * element.n_chars > n_page_chars
    if (
        (element.holds_title and is_content_wrapper)
        or element.tag in ("html", "body")
        or _is_main(element)
    ):
        return False
    words = _tokenize_attributes(attributes, ("class", "role"))
    id_words = _tokenize_attributes(attributes, ("id",))
    # A heading's id is usually a slug of its text, e.g. `market-share`.
    if element.tag not in _HEADINGS or id_words <= _BOILERPLATE_WORDS:
        words |= id_words
    return element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
