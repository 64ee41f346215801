"""Lenient HTML parser that splits a page into visible text blocks, each tied to its DOM element."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import filterfalse

# Standard HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# A trailing slash makes a tag self-closing unless it ends an unquoted attribute value.
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_LANDMARK_TAGS = ("article", "main")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes that describe an element's topic or state (e.g. `tag-social`) rather than its purpose.
_TOPIC_OR_STATE_PATTERN = re.compile(
    r"^(tag|category|topic|has|no|with|without)[-_]|[-_](open|closed|enabled|disabled)$"
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. `names` holds the tokens of its class, id and role attributes.

    `box` is the nearest block-level element, which may be the element itself. `landmark` is
    `article` or `main` if the tag, role or microdata marks it as such.
    """

    tag: str
    parent: "Element | None"
    depth: int
    names: frozenset[str] = frozenset()
    landmark: str | None = None
    hidden: bool = False
    in_link: bool = False
    box: "Element | None" = None


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block-level tags, with the outermost element that directly holds any of it."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed page: its title, elements (parents before children) and blocks in document order."""

    def __init__(self, source: str):
        root = Element("html", None, 0)
        root.box = root
        self.title = ""
        self.elements = [root]
        self.blocks = []
        self._current, self._pieces = root, []
        self._open: dict[str, list[Element]] = defaultdict(list)

        pos = 0
        while match := _MARKUP_PATTERN.search(source, pos):
            self._text(source[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif (
                tag in _RAW_TEXT_END_PATTERNS
                and match[3][-2:] not in _SELF_CLOSING_SUFFIXES
            ):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, pos)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(source[pos : end_match.start()]).split()
                    )
                pos = end_match.end()
            elif tag:
                self._start(tag, match[3])
        self._text(source[pos:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._current.hidden:
            self._pieces.append((_decode_entities(raw_text), self._current))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(
                tag, HEADING_TAGS if tag == "p" or tag in HEADING_TAGS else ()
            )
            while (box := self._current.box).tag == "p" or box.tag in tags_to_close:
                self._close(box)
        elif tag in ("a", "br"):
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in _BLOCK_LEVEL_TAGS
            and tag != "a"
        ):
            return

        parent = self._current
        element = Element(tag, parent, parent.depth + 1)
        element.box = element if tag in _BLOCK_LEVEL_TAGS else parent.box
        element.hidden, element.in_link = (
            parent.hidden or tag in _IGNORED_TAGS,
            parent.in_link,
        )
        role = tag
        if raw_attrs:
            pairs = _ATTRIBUTE_PATTERN.findall(raw_attrs)
            attrs = {name.lower(): value.strip("\"'") for name, value in pairs}
            element.names = _extract_name_tokens(attrs)
            is_article_body = attrs.get("itemprop") == "articleBody"
            role = "main" if is_article_body else attrs.get("role", tag).lower()
            element.in_link |= tag == "a" and "href" in attrs
            if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
                attrs.get("style", "")
            ):
                element.hidden |= tag not in ("html", "body")
            # aria-hidden marks icons and anchors, but also the whole page behind an open dialog,
            # so only honour it on these tags.
            element.hidden |= (
                tag in ("a", "i", "span") and attrs.get("aria-hidden") == "true"
            )
        element.landmark = next(
            (name for name in _LANDMARK_TAGS if name in (tag, role)), None
        )
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        elif tag == "br":
            self._text(" ")
        if self._open[tag]:
            element = self._open[tag][-1]
            # A misnested formatting end tag (e.g. </b>) must not close blocks opened inside it.
            is_formatting = (
                tag not in _BLOCK_LEVEL_TAGS and tag != "a" and not element.hidden
            )
            if not is_formatting or element.box is self._current.box:
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        full_text = "".join(fragment for fragment, _ in fragments)
        if text := " ".join(full_text.split()):
            text_elements = (
                element for fragment, element in fragments if fragment.strip()
            )
            link_chars = sum(
                len(fragment) for fragment, element in fragments if element.in_link
            )
            outermost = min(text_elements, key=lambda element: element.depth)
            self.blocks.append(Block(text, outermost, link_chars / len(full_text)))


def tokenize_label(label: str) -> frozenset[str]:
    """Split a label into lowercase tokens at punctuation and camelCase boundaries."""
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(label)))


def _extract_name_tokens(attrs: dict[str, str]) -> frozenset[str]:
    """Return the tokens of the class, id, role and aria-label attributes.

    Only a single-word aria-label is used, since a longer one may be the article's title.
    """
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    if (aria_label := attrs.get("aria-label", "")).isalpha():
        labels.append(aria_label)
    return tokenize_label(" ".join(filterfalse(_TOPIC_OR_STATE_PATTERN.search, labels)))


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating overlong numeric references that Python rejects."""
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
