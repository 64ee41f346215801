"""Markup and text features for classifying a page's blocks as article content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise, takewhile

from farebox.llm.html_blocks import HEADING_TAGS, Block, Element, Page, tokenize_label

# Prior feature weights, as log odds in favour of content. The markup features come first.
MARKUP_PRIOR = {"in_article": 7.0, "beside_article": -7.0, "in_furniture": -18.0}
PRIOR = MARKUP_PRIOR | {
    "constant": -4.5,
    "named_as_content": 1.5,
    "link_share": -5.0,
    "links_at_an_edge": -8.0,
    "log_words": 0.6,
    "ends_sentence": 0.7,
    "paragraph": 1.0,
    "heading": 1.5,
    "repeats_title": 3.0,
    "legal_wording": -4.0,
    "parent_share_of_prose": 1.0,
    "in_box_of_prose": 4.0,
}

# Tags and class, id or role tokens that sites commonly use to label page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog
    aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookiebar cookies copyright dialog disqus foot footer gdpr login mainmenu
    mainnav masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored submenu subnav subscribe toolbar topbar topnav widget""".split()
)
_CONTENT_NAMES = frozenset("article body content entry post story text".split())
_LAYOUT_NAMES = frozenset("has layout no page with without".split())
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|(uses?|accept|allow)( of| all)? cookies|(cookie|privacy) policy"
    r"|terms of (use|service)"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)((\d+ |reader |leave a )?(comments?|reply|replies|responses)( \(\d+\))?"
    r"|related( (articles?|content|links|news|posts?|stories))?|share this( \w+)?):?"
)
_AD_LABEL_PATTERN = re.compile(r"(?i)advertisement|sponsored( content| links?)?")
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_QUOTING_TAGS = ("blockquote", "figure")
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd figcaption p pre td th".split())

# Minimum share of a page's prose for an element to qualify as the article or part of it.
_MIN_PROSE_SHARE = 0.25


def extract_block_features(page: Page) -> list[tuple]:
    """Return a feature tuple for each block, in the key order of `PRIOR`."""
    boilerplate = _find_boilerplate_elements(page)
    candidate_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ]
    article = (
        _with_descendants(page, _find_article_elements(page, candidate_blocks))
        - boilerplate
    )
    named_as_content = _with_descendants(
        page, (e for e in page.elements if e.names & _CONTENT_NAMES)
    )
    parents = _get_effective_parents(page)
    chars_by_parent = Counter()
    for block in candidate_blocks:
        chars_by_parent[parents[block.element.box]] += _non_link_text_length(block)
    total_chars = max(chars_by_parent.total(), 1)
    threshold = min(
        _MIN_PROSE_SHARE * total_chars, max(chars_by_parent.values(), default=0) / 3
    )
    in_prose_container = _with_descendants(
        page, (box for box, chars in chars_by_parent.items() if chars > threshold)
    )
    boundary_links = _find_boundary_links(
        [b for b in candidate_blocks if b.element in article]
    )
    return [
        (
            block.element in article,
            bool(article) and block.element not in article,
            block.element in boilerplate,
            1,
            block.element in named_as_content,
            block.link_share,
            block in boundary_links,
            math.log(min(block.text.count(" ") + 1, 100)),
            block.text[-1] in '.!?。…"”»',
            block.element.box.tag in ("p", "blockquote", "pre"),
            block.element.box.tag in HEADING_TAGS,
            2 * len(block.text) >= len(page.title) and block.text in page.title,
            len(block.text) < 300
            and bool(_LEGAL_NOTICE_PATTERN.search(block.text.lower())),
            chars_by_parent[parents[block.element.box]] / total_chars,
            block.element in in_prose_container,
        )
        for block in page.blocks
    ]


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements within a menu, header, footer, form, ad, notice or comment."""
    in_article = _with_descendants(
        page, (e for e in page.elements if e.landmark == "article")
    )
    in_landmark = _with_descendants(page, (e for e in page.elements if e.landmark))
    prose_shares = _compute_prose_shares(page, page.blocks)
    ad_containers = {
        block.element.box
        for block in page.blocks
        if _AD_LABEL_PATTERN.fullmatch(block.text)
    }
    heading_anchors = _find_heading_anchors(page) & in_landmark

    def has_boilerplate_marker(element: Element) -> bool:
        if element.tag == "footer" and element.parent.tag in _QUOTING_TAGS:
            return False
        if element.tag == "header" or "header" in element.names:
            if element not in in_landmark and not element.names & _CONTENT_NAMES:
                return True
        return (
            element.tag in _BOILERPLATE_TAGS
            or element.tag == "form"
            or (
                not element.names.isdisjoint(_BOILERPLATE_NAMES)
                and element not in heading_anchors
            )
            or (element in ad_containers and prose_shares[element] < _MIN_PROSE_SHARE)
            # In the HTML standard, a nested article represents a comment on the outer article.
            or (element.landmark == "article" and element.parent in in_article)
        )

    boilerplate_roots = set(
        filter(has_boilerplate_marker, page.elements)
    ) - _find_article_wrappers(page, prose_shares)
    return _with_descendants(page, boilerplate_roots) | _find_boilerplate_sections(page)


def _find_boundary_links(blocks: list[Block]) -> set[Block]:
    """Return short, link-heavy blocks at either end of an article (share bars, tags, pagination).

    List items are included only if every item in the list qualifies.
    """

    def is_short_link(block: Block) -> bool:
        is_short = block.text.count(" ") < 10
        return (
            is_short
            and block.link_share > 0.6
            and block.element.box.tag not in _PROSE_TAGS
        )

    candidates = {
        *takewhile(is_short_link, blocks),
        *takewhile(is_short_link, reversed(blocks)),
    }
    other_boxes = (block.element.box for block in blocks if block not in candidates)
    mixed_lists = {box.parent for box in other_boxes if box.tag == "li"}
    return {
        block for block in candidates if block.element.box.parent not in mixed_lists
    }


def _get_subheadings(page: Page) -> dict[Element, str]:
    return {
        b.element.box: b.text for b in page.blocks if b.element.box.tag in _SUBHEADINGS
    }


def _find_heading_anchors(page: Page) -> set[Element]:
    """Return headings and sections whose id is a slug of the heading text, e.g. `social-life`."""
    return {
        element
        for heading, text in _get_subheadings(page).items()
        for element in (heading, heading.parent)
        if element.names == tokenize_label(text)
        and not element.names <= _BOILERPLATE_NAMES
    }


def _find_boilerplate_sections(page: Page) -> set[Element]:
    """Return the elements in sections with a boilerplate heading such as "3 comments".

    A section ends with its container, at the main landmark, or at the next heading of the same
    or a higher level.
    """
    headings = {
        e
        for e, text in _get_subheadings(page).items()
        if _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
    }
    boilerplate, current_heading = set(), None
    for previous, element in pairwise(page.elements if headings else ()):
        if current_heading and (
            element.depth < current_heading.depth
            or element.landmark == "main"
            or (element.tag in HEADING_TAGS and element.tag <= current_heading.tag)
        ):
            current_heading = None
        if not current_heading and element in headings:
            current_heading = element
            if previous is element.parent and not previous.landmark:
                boilerplate.add(previous)
        if current_heading:
            boilerplate.add(element)
    return boilerplate


def _find_article_wrappers(page: Page, prose_shares: Counter) -> set[Element]:
    """Return the article's wrappers, which are not boilerplate even if named `sidebar-page`."""
    in_boilerplate_tag = _with_descendants(
        page, (e for e in page.elements if e.tag in _BOILERPLATE_TAGS)
    )
    candidates = [
        element for element in page.elements if element not in in_boilerplate_tag
    ]
    with_headline = _with_ancestors(e for e in candidates if e.tag == "h1")
    with_landmark = _with_ancestors(
        e
        for e in candidates
        if e.landmark == "main" or (e.landmark and e in with_headline)
    )
    return with_landmark | {
        e
        for e in candidates
        if e.tag in ("html", "body")
        or (prose_shares[e] > 0.5 and e in with_headline)
        or (
            prose_shares[e] > 0.8
            and not with_headline
            and (e.tag == "form" or e.names & _LAYOUT_NAMES)
        )
    }


def _find_article_elements(page: Page, candidate_blocks: list[Block]) -> list[Element]:
    """Return the article elements that contain a headline.

    Falls back to articles with enough prose, then to the main element. Both fallbacks include the
    page's first headline, regardless of its position.
    """
    prose_shares = _compute_prose_shares(page, candidate_blocks)
    headlines = [
        block.element.box for block in candidate_blocks if block.element.box.tag == "h1"
    ]
    if headline_articles := [
        element
        for element in _with_ancestors(headlines)
        if element.landmark == "article"
    ]:
        return headline_articles
    for landmark, min_share in (("article", _MIN_PROSE_SHARE), ("main", 0)):
        if matches := [
            e
            for e in page.elements
            if e.landmark == landmark and prose_shares[e] > min_share
        ]:
            return matches + headlines[:1]
    return []


def _get_effective_parents(page: Page) -> dict[Element, Element | None]:
    """Map each element to its parent, skipping single-child wrappers."""
    child_counts = Counter(element.parent for element in page.elements)
    parents = {None: None}
    for element in page.elements:
        is_only_child = child_counts[element.parent] == 1
        parents[element] = parents[element.parent] if is_only_child else element.parent
    return parents


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _compute_prose_shares(page: Page, blocks: list[Block]) -> Counter:
    """Return the fraction of the blocks' non-link text contained in each element."""
    shares = Counter()
    total_chars = max(sum(map(_non_link_text_length, blocks)), 1)
    for block in blocks:
        shares[block.element] += _non_link_text_length(block) / total_chars
    for element in reversed(page.elements):
        if element in shares:
            shares[element.parent] += shares[element]
    return shares


def _with_descendants(page: Page, roots: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their descendants."""
    elements = set(roots)
    for element in page.elements if elements else ():
        if element.parent in elements:
            elements.add(element)
    return elements


def _with_ancestors(leaves: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    elements = set()
    for element in leaves:
        while element and element not in elements:
            elements.add(element)
            element = element.parent
    return elements
