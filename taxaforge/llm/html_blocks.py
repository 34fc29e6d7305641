"""Parse HTML into leaf blocks and extract features that separate main content from boilerplate.

A leaf block is a run of text delimited by block-level tags or by two consecutive line breaks.
Pages are rarely well formed, so the parser tolerates unclosed elements and unmatched end tags.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Inline elements, which do not start a new block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr link meta param source track".split())
# Elements whose blocks share a container with the surrounding paragraphs.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure li ol table tbody tfoot thead tr ul".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}

# Region features, and the tags and class, id and role keywords used to infer them.
MAIN, PERIPHERY, DISCUSSION = "region:main", "region:periphery", "region:discussion"
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select".split()
)
_MAIN_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond search share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Class names such as "has-sidebar" describe the layout, not the element.
_LAYOUT_NAME_RE = re.compile(
    r"\b(?:and|has|no|with|without)[-_]\S*|content[-_]sidebar[-_]wrap"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    r"(?P<text>[^<]++|<(?![a-z/!?]))"
    r"|<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe)(?![\w-])"
    rf"{_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\s*>|\Z))"
    rf"|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTES_RE = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_RE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)
_COMMENTS_HEADING_RE = re.compile(
    r"(?i)(?:\d+ |reader |leave a )?(?:comments?|repl(?:y|ies))[\d ():]*"
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    """A leaf block with its text, ancestor features, parent tag and link character count.

    ``container`` is the element that encloses the block and its sibling paragraphs.
    """

    text: str
    ancestry: frozenset[str]
    parent: str
    link_chars: int
    container: _Element


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the block indices from ``first`` to ``end`` (exclusive)."""

    tag: str
    ancestry: frozenset[str]
    container: _Element | None
    first: int
    end: float = math.inf


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return the leaf blocks in page order, with entities decoded and whitespace collapsed."""
    blocks: list[Block] = []
    stack, open_counts = [_Element("", frozenset(), None, 0)], Counter()
    text_parts, link_chars, in_link, after_break = [], 0, False, False

    def flush_block() -> None:
        nonlocal link_chars
        if text_parts and (text := " ".join("".join(text_parts).split())):
            element = stack[-1]
            blocks.append(
                Block(
                    text,
                    element.ancestry,
                    element.tag,
                    link_chars,
                    element.container or element,
                )
            )
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        element = stack.pop()
        element.end = len(blocks)
        open_counts[element.tag] -= 1
        return element.tag

    for text, _, slash, tag, attributes in _TOKEN_RE.findall(page):
        tag = tag.lower()
        if text:
            text_parts.append(html.unescape(text))
            link_chars += in_link * len(text.strip())
            after_break &= text.isspace()
        elif tag == "a":
            in_link = not slash
        elif tag == "br" and not after_break:
            text_parts.append(" ")
            after_break = True
        elif not tag or tag in _INLINE_TAGS:
            continue
        elif slash:
            flush_block()
            in_link = False
            while open_counts[tag] and close_element() != tag:
                pass
        else:
            flush_block()
            while tag != "br" and (
                stack[-1].tag == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ())
            ):
                close_element()
            if tag not in _VOID_TAGS:
                parent = stack[-1]
                container = parent.container if parent.tag in _GROUPING_TAGS else parent
                ancestry = _ancestor_features(parent.ancestry, tag, attributes)
                stack.append(_Element(tag, ancestry, container, len(blocks)))
                open_counts[tag] += 1
    flush_block()
    return blocks


def _find_densest_container(blocks: list[Block]) -> _Element | None:
    """Return the container with the most non-link text, weighting those with an ``<h1>`` 3x."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.container] += len(block.text) - block.link_chars
    h1_containers = {block.container for block in blocks if block.parent == "h1"}
    return max(
        char_counts,
        key=lambda elem: char_counts[elem] * (3 if elem in h1_containers else 1),
        default=None,
    )


def find_main_region(blocks: list[Block]) -> set[str]:
    """Return the features of the most specific main region in the markup, or an empty set."""
    regions = [{MAIN, "in:article"}, {MAIN, "in:main"}, {MAIN}]
    return next(
        (region for region in regions if any(region <= b.ancestry for b in blocks)),
        set(),
    )


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the active feature names for each block of a page."""
    main_region = find_main_region(blocks)
    densest = _find_densest_container(blocks)
    features = []
    discussion_end = 0
    for index, (text, ancestry, parent, link_chars, container) in enumerate(blocks):
        block_features = [
            *ancestry,
            f"parent:{parent}",
            f"words:{min(text.count(' ').bit_length(), 6)}",
            f"links:{min(-(-3 * link_chars // len(text)), 3)}",
            f"place:{4 * index // len(blocks)}",
            "ends:sentence" if text[-1] in '.!?"”。' else "ends:open",
        ]
        if not main_region <= ancestry:
            block_features.append("region:outside")
        if not main_region and not densest.first <= index < densest.end:
            block_features.append("region:sparse")
        if parent in ("h2", "h3", "h4") and _COMMENTS_HEADING_RE.fullmatch(text):
            discussion_end = container.end
        if index < discussion_end:
            block_features.append(DISCUSSION)
        if "©" in text:
            block_features.append("text:copyright")
        features.append(block_features)
    return features


@lru_cache(maxsize=4096)
def _ancestor_features(
    inherited: frozenset[str], tag: str, attributes: str
) -> frozenset[str]:
    """Return the features an element's content inherits: enclosing tags and region type."""
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(_NAME_ATTRIBUTES_RE.findall(attributes))
    )
    words = {
        word.lower() for word in _NAME_WORD_RE.findall(_LAYOUT_NAME_RE.sub("", names))
    }
    features = inherited | {f"in:{tag}"}
    is_page_header = "header" in words | {tag} and MAIN not in inherited
    # By HTML convention, a nested <article> is a user comment.
    is_periphery = tag in _BOILERPLATE_TAGS or (
        tag == "article" and "in:article" in inherited
    )
    if (
        is_periphery
        or is_page_header
        or words & _BOILERPLATE_WORDS
        or _HIDDEN_RE.search(attributes)
    ):
        return features - {MAIN} | {PERIPHERY}
    if tag == "main" or (
        PERIPHERY not in features and (tag == "article" or words & _MAIN_CONTENT_WORDS)
    ):
        return features - {PERIPHERY, "in:form"} | {MAIN}
    # Some sites wrap the whole page in a <form>, so a form may contain its own main region.
    return features - {MAIN} if tag == "form" else features
