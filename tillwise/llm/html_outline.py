"""Tokenize an HTML page so it can be compared with other pages.

A token is emitted for the start and end of each block element and for each text block. Each token hashes its tag or
text together with its DOM path, so the same tag or phrase under two different paths yields two distinct tokens.
Malformed markup is repaired in linear time, using rules similar to a browser's.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# Token kind, stored in the two lowest bits.
OPEN, CLOSE, TEXT = 0, 1, 2
KIND_MASK = 3
# Sentinel start index for inline elements, which emit no tokens.
INLINE = -1

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LANDMARK_TAGS = {"article", "main"}
# Layout containers. NUMBERED_TAGS are identified by sibling position when they have no class or id.
NUMBERED_TAGS = {"div", "table", "tr", "td"}
CONTAINER_TAGS = {*LANDMARK_TAGS, *NUMBERED_TAGS, "section", "center", "tbody", "form"}
LIST_TAGS = {"ul", "ol", "dl"}
# Elements that contain no article content.
BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "menu", "dialog"}
WIDGET_TAGS = {
    "button",
    "select",
    "svg",
    "template",
    "object",
    "video",
    "audio",
    "canvas",
}
BLOCK_TAGS = {
    *HEADING_TAGS,
    *CONTAINER_TAGS,
    *LIST_TAGS,
    *BOILERPLATE_TAGS,
    *"p pre blockquote address li dt dd th thead tfoot caption figure figcaption".split(),
    *"details summary fieldset legend hgroup".split(),
}
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr html head body".split()
)

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = {
    *"nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar skip".split(),
    *"header masthead banner footer foot contentinfo copyright legal disclaimer".split(),
    *"sidebar side aside complementary widget widgets related recommended popular trending tags".split(),
    *"notice alert alertdialog cookie cookies consent gdpr dialog modal popup overlay paywall".split(),
    *"ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion".split(),
    *"newsletter subscribe signup login search share sharing social".split(),
    *"comment comments reply replies respond responses discussion disqus".split(),
}
# Modifier classes such as has-sidebar, tag-social or comments-open describe the page and are not boilerplate hints.
MODIFIER_WORDS = {"has", "with", "without", "no", "tag", "category"}
MODIFIER_NAMES = {
    "comments open",
    "comments closed",
    "ad free",
    "ads free",
    "search highlight",
    "search term",
}
# Hints that can also appear on a page-level wrapper, and the labels of the content container inside it.
LAYOUT_HINTS = {"form", "sidebar", "side", "nav", "navbar", "menu", "header", "footer"}
CONTENT_NAMES = {"content", "main", "main-content", "article", "entry", "post", "story"}
# A class such as entry-header marks the article title, not the page header.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Headings that end an article, and headings that mark a container as boilerplate when they come first in it.
CLOSING_HEADING = re.compile(
    r"(\d+ |no |reader'?s?'? |user )?(comments?|replies)( \(\d+\))?:?|leave a (comment|reply)"
    r"|(related|popular|recent) (articles|links|posts|stories)",
    re.IGNORECASE,
)
BOILERPLATE_HEADING = re.compile(
    f"{CLOSING_HEADING.pattern}|advertisement", re.IGNORECASE
)
# Pseudo-tag added to Element.holds when the element has prose outside headings.
TEXT_NODE = "#text"

_LINK_CONTAINER_TAGS = {*LIST_TAGS, *NUMBERED_TAGS, "section"}
_PROSE_CONTAINER_TAGS = {*LANDMARK_TAGS, "h1", "p"}

# Maps a start tag to the open elements it implicitly closes, repeating while the innermost one matches.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?:[!?]|/(?![a-z]))[^>]*+>?
      | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_NUMERIC_SUFFIX = re.compile(r"[-_][0-9]+")
# Python rejects integer strings with thousands of digits, and no code point is that large.
_LONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning tokens ``start`` to ``end``. ``holds`` contains its tag name and those of its descendants.

    ``wraps_content`` is true if it is or contains an article or content container, with no boilerplate hints other
    than ``LAYOUT_HINTS`` along the path.
    """

    name: str
    token: int
    start: int
    is_furniture: bool = False
    is_layout: bool = True
    wraps_content: bool = False
    end: int = 0
    links: int = 0
    holds: set[str] = field(default_factory=set)
    children: list["Element"] = field(default_factory=list)
    unnamed_children: int = 0

    @property
    def may_wrap_article(self) -> bool:
        """Whether this container may hold the article despite boilerplate hints.

        Some sites wrap the whole page in a form, or in a container named after the sidebar inside it.
        """
        return (
            self.name in CONTAINER_TAGS
            and TEXT_NODE in self.holds
            and not self.holds.isdisjoint({"h1", "main"})
        )


class Outline:
    """A parsed page as parallel lists of ``tokens``, ``texts`` and ``prose`` (character counts excluding link text).

    Boilerplate keeps its tokens, but its text and prose counts are cleared. It covers elements marked up as a menu,
    header, footer, sidebar, notice, ad, form or comment, hidden elements, and lists that are mostly links.
    """

    def __init__(self, html: str | None):
        self.root = Element("", OPEN, 0)
        self.tokens = [OPEN]
        self.texts = [""]
        self.prose = [0]
        self._open = [self.root]
        self._open_names = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._muted = 0

        text, *rest = _MARKUP.split(html or "")
        self._add_text(text.removeprefix("\ufeff"))
        for tag, attributes, text in zip(
            rest[1::4], rest[2::4], rest[3::4], strict=True
        ):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()
        self._clear_furniture()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(
                unescape(_LONG_CHAR_REFERENCE.sub("&#xFFFD", text))
                if "&" in text
                else text
            )
            self._linked += len(text) * self._in_link

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_text()
        elif tag not in VOID_TAGS:
            self._start_inline(tag, attributes)

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Track an inline element only if it is a link or hides its text. The enclosing block stays open."""
        if tag == "a":
            self._end_tag("a")
            self._in_link = "href" in attributes.lower()
            self._open[-1].links += self._in_link
        hides_text = (
            tag in WIDGET_TAGS
            or self._open_names[tag]
            or self._describe(tag, attributes)[1]
        )
        if hides_text and not attributes.endswith("/"):
            self._open.append(Element(tag, self._open[-1].token, start=INLINE))
            self._open_names[tag] += 1
            self._muted += 1

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        if self._open_names["p"]:
            self._end_tag("p")
        while self._open[-1].name in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()

        parent = self._open[-1]
        label, hints = self._describe(tag, attributes)
        if tag in BOILERPLATE_TAGS:
            hints.add(tag)
        if tag in NUMBERED_TAGS and not label:
            label = str(parent.unnamed_children)
            parent.unnamed_children += 1
        # A header inside the article contains its title, so it is not boilerplate.
        in_article = self._open_names["article"] or self._open_names["main"]
        is_boilerplate = bool(hints - {"header"} if in_article else hints)

        element = Element(
            tag,
            _hash_token(f"{tag} {label}", parent, OPEN),
            len(self.tokens),
            is_boilerplate,
        )
        element.is_layout = (
            not is_boilerplate or tag in CONTAINER_TAGS and hints <= LAYOUT_HINTS
        )
        element.wraps_content = not is_boilerplate and (
            tag == "article" or label in CONTENT_NAMES
        )
        parent.children.append(element)
        self._open.append(element)
        self._open_names[tag] += 1
        self._add_token(element.token)

    def _describe(self, tag: str, attributes: str) -> tuple[str, set[str]]:
        """Return the element's label and boilerplate hints.

        Inline classes inside ``pre`` are syntax highlighting and a heading's id just repeats its text, so neither
        counts as a hint.
        """
        if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
            return "", set()
        label, hints = _parse_attributes(attributes, tag not in HEADING_TAGS)
        return label, (
            hints & {"hidden"}
            if self._open_names["pre"] and tag not in BLOCK_TAGS
            else hints
        )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == "br":
            self._parts.append(" ")
        if self._open_names[tag]:
            while self._close().name != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_text()

    def _close(self) -> Element:
        if self._open[-1].start != INLINE:
            self._end_text()
        element = self._open.pop()
        self._open_names[element.name] -= 1
        if element.start == INLINE:
            self._muted -= 1
            return element
        element.end = len(self.tokens)
        element.holds.add(element.name)
        self._add_token(element.token | CLOSE)
        self._in_link &= not element.links
        element.is_furniture |= element.name in (
            "div",
            "section",
        ) and self._is_headed_as_furniture(element)
        element.wraps_content &= element.is_layout
        if self._open and element.wraps_content:
            self._open[-1].wraps_content = True
        if self._open and (not element.is_furniture or element.may_wrap_article):
            self._open[-1].holds |= element.holds
            self._open[-1].links += element.links
        return element

    def _is_headed_as_furniture(self, element: Element) -> bool:
        first = element.children[0] if element.children else element
        has_heading = (
            first.name in HEADING_TAGS
            and first.start == element.start + 1
            and "h1" not in element.holds
        )
        return (
            has_heading
            and BOILERPLATE_HEADING.fullmatch(self.texts[first.start + 1]) is not None
        )

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add_token(
                    _hash_token(text, self._open[-1], TEXT),
                    text,
                    max(len(text) - self._linked, 0),
                )
                if self.prose[-1] and self._open[-1].name not in HEADING_TAGS:
                    self._open[-1].holds.add(TEXT_NODE)
            self._parts, self._linked = [], 0

    def _add_token(self, token: int, text: str = "", prose_length: int = 0) -> None:
        self.tokens.append(token)
        self.texts.append(text)
        self.prose.append(prose_length)

    def _clear_furniture(self) -> None:
        """Clear boilerplate text. If no prose would remain, ignore the hints on content wrappers."""
        prose_sums = list(accumulate(self.prose))
        spans = list(self._furniture(prose_sums, doubting=False))
        if (
            sum(prose_sums[end] - prose_sums[start] for start, end in spans)
            == prose_sums[-1]
        ):
            spans = list(self._furniture(prose_sums, doubting=True))
        for start, end in spans:
            self.texts[start:end], self.prose[start:end] = [""] * (end - start), [0] * (
                end - start
            )

    def _furniture(
        self, prose_sums: list[int], doubting: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield non-overlapping spans of boilerplate tokens, given the prefix sums of the prose lengths."""
        char_sums = list(accumulate(map(len, self.texts)))
        stack = [self.root]
        while stack:
            element = stack.pop()
            prose_length = prose_sums[element.end] - prose_sums[element.start]
            is_boilerplate = element.is_furniture
            if is_boilerplate:
                is_wrapper = (
                    element.may_wrap_article or doubting and element.wraps_content
                )
                is_boilerplate = not (is_wrapper and 2 * prose_length > prose_sums[-1])
            elif (
                element.links >= 3
                and element.name in _LINK_CONTAINER_TAGS
                and element.holds.isdisjoint(_PROSE_CONTAINER_TAGS)
            ):
                is_boilerplate = (
                    4 * prose_length < char_sums[element.end] - char_sums[element.start]
                )
            start = (
                element.start
                if is_boilerplate
                else self._end_of_article(element, prose_sums)
            )
            if start < element.end:
                yield start, element.end
            stack += (child for child in element.children if child.start < start)

    def _end_of_article(self, container: Element, prose_sums: list[int]) -> int:
        """Return the start of any trailing ``CLOSING_HEADING`` sections that follow prose, else the container's end."""
        end, top_kept_heading = container.end, "h7"
        for child in reversed(container.children):
            if child.name in HEADING_TAGS and child.name < top_kept_heading:
                follows_prose = (
                    child.name != "h1"
                    and prose_sums[child.start] > prose_sums[container.start]
                )
                if follows_prose and CLOSING_HEADING.fullmatch(
                    self.texts[child.start + 1]
                ):
                    end = child.start
                else:
                    top_kept_heading = child.name
            elif not child.is_furniture and (
                "h1" in child.holds or child.wraps_content
            ):
                break
        return end


def _hash_token(value: str, parent: Element, kind: int) -> int:
    return (
        xxh3_64_intdigest(value.encode(errors="replace"), parent.token) >> 3 << 2 | kind
    )


def _parse_attributes(attributes: str, use_id_hints: bool) -> tuple[str, set[str]]:
    """Return the label that identifies an element across pages, and its boilerplate hints."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    hints = set()
    for name in [
        *classes,
        values.get("id", "") if use_id_hints else "",
        values.get("role", ""),
    ]:
        words = [word.lower().rstrip("0123456789") for word in _NAME_PART.findall(name)]
        if MODIFIER_WORDS.isdisjoint(words) and " ".join(words) not in MODIFIER_NAMES:
            hints |= BOILERPLATE_WORDS.intersection(words) - (
                {"header"} if ARTICLE_WORDS.intersection(words) else set()
            )
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    ):
        hints.add("hidden")
    return (
        _NUMERIC_SUFFIX.sub("", classes[0] if classes else values.get("id", "")),
        hints,
    )
