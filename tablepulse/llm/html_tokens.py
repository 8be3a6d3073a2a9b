"""Tokenize HTML into a flat list of tags and text runs, each annotated with the context used to weight it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Page zones a token can belong to. FURNITURE is boilerplate, and INSET is boilerplate inside the article.
# A page without an article landmark has only plain text and boilerplate.
ARTICLE = "article"
INSET = "inset"
OUTSIDE = "outside"
FURNITURE = "furniture"
PLAIN = "plain"
TAG = "tag"
WORDS = "words"
LINK_WORDS = "link words"

# Standard HTML element names, grouped by behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_NON_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)

# Common class, id and role keywords that indicate boilerplate or article content.
_BOILERPLATE_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_HINTS = re.compile(
    r"article|story|(article|entry|main|post|story)[-_]*(body|content|text)"
)
_LAYOUT_HINTS = frozenset({"category", "has", "no", "tag", "with", "without"})

# Every branch also terminates at end of input, so unclosed markup is scanned once instead of again from each "<".
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?|({_NON_TEXT_TAG_PATTERN})(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8}+)?\d*+(?<=\d{9})")


class Token(NamedTuple):
    """A tag or text run. ``element`` is the tag name or the text's enclosing block, and ``text`` is its output text.

    ``count`` is the number of words or tags. Tags in an inset count as zero so that it cannot split the article.
    """

    kind: str
    zone: str
    element: str
    text: str
    count: int


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page in linear time, tolerating malformed HTML. Scripts, styles and comments are skipped."""
    parts = _MARKUP.split(page)
    # A page that appears to be all boilerplate may be wrapped in a form, or have an unclosed menu before its article.
    for article_parent_zones in ((PLAIN,), (PLAIN, FURNITURE)):
        tokens = list(_iter_token_fields(parts, _OpenElements(article_parent_zones)))
        zones_with_words = {
            zone for kind, zone, _, _, count in tokens if kind != TAG and count
        }
        if zones_with_words != {FURNITURE}:
            break
    default_zone = OUTSIDE if ARTICLE in zones_with_words else PLAIN
    return [
        Token(kind, default_zone if zone == PLAIN else zone, *fields)
        for kind, zone, *fields in tokens
    ]


def _iter_token_fields(
    parts: list[str], open_elements: _OpenElements
) -> Iterator[tuple]:
    """Yield each token's fields. ``parts`` alternates between text and the four capture groups of ``_MARKUP``."""
    for index in range(0, len(parts), 5):
        if text := parts[index]:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
            yield (
                LINK_WORDS if open_elements.counts["a"] else WORDS
            ), open_elements.zone, open_elements.block, text, len(text.split())
        if index + 3 < len(parts) and (name := parts[index + 3]):
            name = name.lower()
            zone = (
                open_elements.close(name)
                if parts[index + 2]
                else open_elements.open(name, parts[index + 4])
            )
            element, text = (name, " ") if name in _BLOCK_TAGS else ("inline", "")
            yield TAG, zone, element, text, int(zone != INSET)


class _OpenElements:
    """Stack of currently open elements, each with its zone and nearest block element."""

    def __init__(self, article_parent_zones: tuple[str, ...]) -> None:
        self.article_within = article_parent_zones
        self.stack = [("", PLAIN, "body")]
        self.counts: Counter[str] = Counter()
        self.zone, self.block = PLAIN, "body"

    def open(self, name: str, attributes: str) -> str:
        """Open an element and return the zone of its start tag."""
        ends_paragraph = (
            self.block == "p"
            and name in _BLOCK_TAGS
            and name not in ("br", "button", "select")
        )
        if ends_paragraph or (name == self.block and name in _IMPLICITLY_CLOSED_TAGS):
            self.close(self.block)
        zone = _classify_zone(self.zone, name, attributes, self.article_within)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self.zone, self.block = zone, name if name in _BLOCK_TAGS else self.block
            self.stack.append((name, zone, self.block))
            self.counts[name] += 1
        return zone

    def close(self, name: str) -> str:
        """Close the innermost element with this name, if any, and its descendants. Return the zone of the end tag."""
        closed_name, zone = None, self.zone
        while self.counts[name] and closed_name != name:
            closed_name, zone, _ = self.stack.pop()
            self.counts[closed_name] -= 1
        _, self.zone, self.block = self.stack[-1]
        return zone


def _classify_zone(
    parent_zone: str, name: str, attributes: str, article_parent_zones: tuple[str, ...]
) -> str:
    if name in ("html", "body"):
        return parent_zone
    is_boilerplate = name in _BOILERPLATE_TAGS
    is_article = name in ("article", "main")
    if attributes:
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        is_boilerplate |= "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        for hint in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split():
            words = re.findall("[a-z]+", hint)
            is_boilerplate |= _LAYOUT_HINTS.isdisjoint(
                words
            ) and not _BOILERPLATE_HINTS.isdisjoint(words)
            is_article |= (
                bool(_ARTICLE_HINTS.fullmatch(hint)) or attrs.get("role") == "main"
            )
    if name == "main":
        return ARTICLE
    if is_boilerplate:
        return INSET if parent_zone in (ARTICLE, INSET) else FURNITURE
    return (
        ARTICLE if is_article and parent_zone in article_parent_zones else parent_zone
    )
