"""Parse HTML into text blocks, with statistics for each root-to-leaf tag path."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

PAGE_SCHEMA = (
    "struct<blocks: array<struct<path_no: int, text: string>>, paths: array<struct<path: string,"
    " container: string, emphasis: int, is_furniture: boolean, first_block: int, last_block: int,"
    " n_blocks: int, n_chars: long, n_link_chars: long, n_marks: long>>>"
)

# As in browsers, elements nested deeper than this are parsed as siblings. Their text is kept.
MAX_DEPTH = 100

# HTML tags grouped by their role in text extraction: non-prose content, paragraphs, paragraph
# wrappers, site boilerplate, and the remaining block-level elements.
IGNORED_TAGS = frozenset(
    "template noscript iframe object svg canvas video audio select button".split()
)
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary address".split()
)
WRAPPER_TAGS = frozenset(
    "ul ol dl blockquote figure section details table thead tbody tfoot tr td th".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | WRAPPER_TAGS
    | BOILERPLATE_TAGS
    | {"html", "body", "main", "article", "div", "center", "fieldset"}
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Matches a comment, declaration, raw text element or tag. Unterminated markup extends to the end of
# the page, so no input is scanned twice.
MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Modifier classes such as has-sidebar or tag-social don't identify the element's own role.
DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|without|no|tag|category)[-_][\w-]*")
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _Element(NamedTuple):
    """An open element. ``container`` is the path of the article or layout element that contains its text."""

    tag: str
    path: str = "/"
    container: str = "/"
    furniture: tuple[str, ...] = ()
    in_article: bool = False
    is_unseen: bool = False


@dataclass
class _PathStats:
    element: _Element
    path_no: int
    first_block: int
    last_block: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0


def parse_page(html: str | None) -> tuple[list[tuple], list[tuple]]:
    """Parse HTML into a ``PAGE_SCHEMA`` value. Malformed markup is parsed best-effort and never raises."""
    parser = _PageParser()
    html = html or ""
    position = 0
    for markup in MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position, (_, is_end, tag, attributes) = markup.end(), markup.groups()
        if is_end:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, _describe_paths(list(parser.totals.values()))


def _describe_paths(path_stats: list[_PathStats]) -> list[tuple]:
    """Build the path records. A non-header element with the headline and most of the text isn't boilerplate."""
    chars_by_path = Counter()
    headline_ancestors = set()
    headline_containers = set()
    for stats in path_stats:
        for path in stats.element.furniture:
            chars_by_path[path] += stats.n_chars
        if stats.element.path.endswith("/h1/"):
            headline_ancestors.update(stats.element.furniture)
            headline_containers.add(stats.element.container)
    n_chars = sum(stats.n_chars for stats in path_stats)
    content_wrappers = {
        path
        for path in headline_ancestors
        if 2 * chars_by_path[path] > n_chars and "header" not in path
    }
    return [
        (
            stats.element.path,
            stats.element.container,
            stats.element.in_article + (stats.element.container in headline_containers),
            not content_wrappers.issuperset(stats.element.furniture),
            stats.first_block,
            stats.last_block,
            stats.n_blocks,
            stats.n_chars,
            stats.n_link_chars,
            stats.n_marks,
        )
        for stats in path_stats
    ]


class _PageParser:
    def __init__(self):
        self.blocks: list[tuple[int, str]] = []
        self.totals: dict[str, _PathStats] = {}
        self._open = [_Element("")]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0
        self._after_break = False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in IGNORED_TAGS and attributes.endswith("/"):
            return
        words, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            words
        )
        if tag in BLOCK_TAGS:
            self._start_block(
                tag,
                words,
                is_hidden,
                is_boilerplate and tag not in ("html", "body", "main"),
            )
            return
        is_code = self._n_open["pre"] or self._n_open["code"]
        is_ignored = is_hidden or tag in IGNORED_TAGS or is_boilerplate and not is_code
        if (
            is_ignored
            or tag == "code"
            or tag == "a"
            and "href" in attributes.lower()
            or self._n_open[tag]
        ):
            parent = self._open[-1]
            self._push(_Element(tag, *parent[1:-1], parent.is_unseen or is_ignored))

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def add_text(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            if "&" in data:
                data = unescape(OVERLONG_REFERENCE.sub("\ufffd", data))
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._n_open["a"] and not self._n_open["h1"]:
                self._n_link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            if element.path not in self.totals:
                self.totals[element.path] = _PathStats(
                    element, len(self.totals), len(self.blocks)
                )
            stats = self.totals[element.path]
            stats.last_block = len(self.blocks)
            stats.n_blocks += 1
            stats.n_chars += len(text)
            stats.n_link_chars += min(self._n_link_chars, len(text))
            stats.n_marks += len(PUNCTUATION.findall(text))
            self.blocks.append((stats.path_no, text))
        self._parts, self._n_link_chars, self._after_break = [], 0, False

    def _start_block(
        self, tag: str, words: list[str], is_hidden: bool, is_boilerplate: bool
    ) -> None:
        self.end_tag("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent = self._open[-1]
        is_named = words and (is_boilerplate or tag not in PARAGRAPH_TAGS)
        segment = (
            f"{tag}{'!' if is_boilerplate else '.'}{'-'.join(words):.40}/"
            if is_named
            else f"{tag}/"
        )
        within_max_depth = len(self._open) <= MAX_DEPTH
        path = parent.path + segment if within_max_depth else parent.path
        is_article = tag == "article" and not is_boilerplate
        inherits_container = tag in PARAGRAPH_TAGS or tag in WRAPPER_TAGS and not words
        container = (
            path
            if is_article or not (inherits_container or self._n_open["article"])
            else parent.container
        )
        boilerplate_paths = (
            (*parent.furniture, path)
            if is_boilerplate and within_max_depth
            else parent.furniture
        )
        if (parent.tag, tag) == ("header", "h1") and self._n_open["article"]:
            boilerplate_paths = boilerplate_paths[:-1]
        in_article = parent.in_article or is_article or tag == "main"
        self._push(
            _Element(
                tag,
                path,
                container,
                boilerplate_paths,
                in_article,
                parent.is_unseen or is_hidden,
            )
        )

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _pop(self) -> str:
        tag = self._open[-1].tag
        if tag in BLOCK_TAGS:
            self.end_block()
        self._n_open[self._open.pop().tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    attrs = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    is_hidden = "hidden" in attrs or bool(
        INVISIBLE_STYLE.search(attrs.get("style") or "")
    )
    return [
        word.lower() for word in NAME_WORDS.findall(DESCRIPTIVE_NAME.sub("", names))
    ], is_hidden
