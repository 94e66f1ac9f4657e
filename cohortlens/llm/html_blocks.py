"""Parse HTML into text blocks and filter out boilerplate identified by its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML tag categories: inline elements, void elements, and boilerplate containers.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_AUTO_CLOSING_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in class names, IDs and roles that indicate menus, notices, ads, widgets and user comments.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Class names with these prefixes describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Character references too long to be a code point, which may also exceed Python's int conversion limit.
_OVERSIZED_CHARREF_RE = re.compile(r"&#\d{100,};?")


class ContentZone(IntEnum):
    """How strongly the markup identifies a block as main content, from weakest to strongest."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags.

    ``tags`` holds the preceding tags as tokens. ``in_frame`` is true inside a boilerplate or hidden element.
    """

    tags: list[str]
    text: str
    zone: ContentZone
    in_frame: bool
    is_mostly_links: bool


class _Element(NamedTuple):
    name: str = ""
    depth: int = 0
    zone: ContentZone = ContentZone.UNMARKED
    in_frame: bool = False
    in_link: bool = False


def extract_content_blocks(html: str) -> list[Block]:
    """Return the non-boilerplate blocks of the strongest content zone, in document order.

    If every block is boilerplate (e.g. a form or unclosed menu wraps the whole page), fall back to article blocks.
    Malformed HTML never raises: unmatched end tags are ignored, and unclosed elements end with their parent or the page.
    """
    blocks = _BlockParser().read(html)
    candidates = [block for block in blocks if not block.in_frame]
    if not candidates:
        return [block for block in blocks if block.zone == ContentZone.ARTICLE]
    best_zone = max(block.zone for block in candidates)
    return [
        block
        for block in candidates
        if block.zone == best_zone and (best_zone or not block.is_mostly_links)
    ]


class _BlockParser:
    def __init__(self) -> None:
        self._open = [_Element()]
        self._open_names = Counter()
        self._blocks = []
        self._tags = []
        self._texts = []
        self._link_length = 0
        # The element in which the current block started.
        self._holder = self._open[0]

    def read(self, html: str) -> list[Block]:
        parts = _MARKUP_RE.split(html)
        self._add_text(parts[0])
        for slash, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if name:
                self._add_tag(name.lower(), bool(slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        return self._blocks

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.in_frame == self._holder.in_frame:
            self._texts.append(
                unescape(_OVERSIZED_CHARREF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._link_length += len(text.strip()) if element.in_link else 0

    def _add_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if name == "br":
            self._texts.append(" ")
            return
        is_block = name not in _INLINE_TAGS
        if is_block:
            self._end_block()
            self._tags.append(f"</{name}>" if is_end_tag else f"<{name}>")
            if not is_end_tag and self._holder.name in (
                "p",
                name in _AUTO_CLOSING_TAGS and name,
            ):
                self._close(self._holder.name)
        if is_end_tag:
            self._close(name)
        elif (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open.append(_make_child_element(self._open[-1], name, attributes))
            self._open_names[name] += 1
        if is_block or self._open[-1].depth < self._holder.depth:
            self._end_block()
            self._holder = self._open[-1]

    def _close(self, name: str) -> None:
        closed_name = None
        while closed_name != name and self._open_names[name]:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            is_mostly_links = 2 * self._link_length > len(text)
            self._blocks.append(
                Block(
                    self._tags,
                    text,
                    self._holder.zone,
                    self._holder.in_frame,
                    is_mostly_links,
                )
            )
            self._tags = []
        self._texts, self._link_length = [], 0


def _make_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    keywords, is_hidden, role = (
        _parse_attributes(attributes) if attributes else (frozenset(), False, "")
    )
    if "main" in (name, role) and not is_hidden:
        return _Element(name, parent.depth + 1, max(parent.zone, ContentZone.MAIN))
    is_header = parent.zone == ContentZone.UNMARKED and (
        name == "header" or "header" in keywords
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or is_hidden
        or is_header
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    zone = (
        ContentZone.ARTICLE
        if name == "article" or role in ("article", "articlebody")
        else parent.zone
    )
    in_boilerplate = parent.in_frame or is_boilerplate and name not in ("html", "body")
    return _Element(
        name, parent.depth + 1, zone, in_boilerplate, name == "a" or parent.in_link
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool, str]:
    """Return an element's class, ID and role keywords, whether it is hidden, and its role."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".replace(
        "_", "-"
    ).split()
    # Skip long names: they are usually heading slugs and can contain any word.
    keywords = (
        name.split("-")
        for name in names
        if name.count("-") < 3 and not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return (
        frozenset().union(*keywords),
        bool(is_hidden),
        values.get("role") or values.get("itemprop", ""),
    )
