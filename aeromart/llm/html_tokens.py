"""Tokenize HTML into a balanced sequence of block-level start tags, end tags and text blocks.

A token's *role* is a hash of its path from the root and, for a text block, its text. Tokens with
the same role serve the same purpose across the pages of a site. Similar sibling containers share a
*kind*, and their roles differ only by sibling order.

Every visible text block becomes a token, including menus and footers. Semantic hints in the markup
are only recorded here, as bit flags called *traits*.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

TAG = 1
END = 2
CONTAINER = 4
"""An element that can contain a whole article, unlike a paragraph or a list."""
ARTICLE = 8
MAIN = 16
HEADING = 32
HEADLINE = 64
SECTION = 128
TABLE = 256
"""A table, or any of its parts."""
BOILERPLATE = 512
"""An element whose tag marks it as boilerplate, such as ``nav``."""
DOUBTFUL = 1024
"""An element whose class, id or role suggests boilerplate, such as "cookie-bar"."""
FORM = 2048
HEADER = 4096
"""A ``header`` outside ``article`` and ``main``, which may belong to the site or the article."""

_ORDER_BITS = 24

_TAGS_BY_TRAITS = {
    TAG: "p hgroup ul ol li dl dt dd blockquote pre figure figcaption caption address details "
    "summary fieldset legend",
    HEADING | HEADLINE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    CONTAINER: "html body div center header",
    CONTAINER | ARTICLE: "article",
    CONTAINER | MAIN: "main",
    CONTAINER | SECTION: "section",
    CONTAINER | TABLE: "table thead tbody tfoot tr td th",
    CONTAINER | FORM: "form",
    CONTAINER | BOILERPLATE: "nav aside footer dialog menu",
}
_BLOCK_TAG_TRAITS = {
    tag: TAG | traits
    for traits, tags in _TAGS_BY_TRAITS.items()
    for tag in tags.split()
}
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
# The remaining void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes an open ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# A class, id or role is ``DOUBTFUL`` if it has a boilerplate keyword and the rest is generic words.
_ADVERT_WORDS = frozenset("ad ads advert advertisement sponsor sponsored".split())
_THIRD_PARTY_WORDS = _ADVERT_WORDS | frozenset(["comment", "comments"])
_BOILERPLATE_WORDS = _THIRD_PARTY_WORDS | frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sidebar "
    "social subscribe".split()
)
_GENERIC_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form "
    "icons inline inner item items left link links list main page panel post posts primary reader "
    "right section signup site slot stories thread top unit user widget wrap wrapper".split()
)
_PAGE_HEADER = re.compile("(site|main|top|global)?[-_]?header")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*>?
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | (svg|noscript|template|iframe|object|audio|video|canvas|select|button)
        (?=[\s>])(?:(?!<\2).)*?</\2\s*>
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD_BOUNDARY = re.compile("[^A-Za-z]+|(?<=[A-Za-z][a-z])(?=[A-Z][a-z]{2})")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Page:
    """A tokenized page.

    ``roles`` and ``codes`` have one entry per token, and ``texts`` is keyed by token index. A tag's
    code is its negated traits. A text block's code is its length excluding link text.
    """

    roles: list[int] = field(default_factory=list)
    codes: list[int] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)


def tokenize(html: str) -> Page:
    """Tokenize any string. Missing end tags are inferred; unmatched ones only end a text block."""
    parts = _MARKUP.split(html)
    closing_flags = parts[3::6]
    tags = [tag and tag.lower() for tag in parts[4::6]]
    # For each tag, look ahead to the next block-level tag and record it if it is a start tag.
    first_children, next_start_tag = [], ""
    for is_closing, tag in zip(reversed(closing_flags), reversed(tags)):
        first_children.append(next_start_tag)
        if tag in _BLOCK_TAG_TRAITS:
            next_start_tag = "" if is_closing else tag

    tokenizer = _PageTokenizer()
    tokenizer.add_text(parts[0])
    for is_closing, tag, raw_attrs, text in zip(
        closing_flags, tags, parts[5::6], parts[6::6]
    ):
        tokenizer.add_tag(tag, raw_attrs, bool(is_closing), first_children.pop())
        if text:
            tokenizer.add_text(text)
    return tokenizer.finish()


def get_role_kind(role: int) -> int:
    """Return the part of a container's start tag role that it shares with similar siblings."""
    return role >> _ORDER_BITS


@dataclass(slots=True)
class _OpenElement:
    tag: str
    role: int
    traits: int
    is_hidden: bool = False
    children_by_kind: dict[int, int] = field(default_factory=dict)


class _PageTokenizer:
    """Incrementally build a ``Page`` from tags and text.

    Links and suppressed inline elements end with their text block, as the end tag may be missing.
    """

    def __init__(self):
        self._page = Page()
        self._stack = []
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = None, 0
        self._push(_OpenElement("", 0, TAG | CONTAINER))

    def add_text(self, text: str) -> None:
        if not (self._stack[-1].is_hidden or self._muted_depth):
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._linked += len(text) * self._in_link

    def add_tag(
        self, tag: str | None, raw_attrs: str, is_closing: bool, first_child: str
    ) -> None:
        if tag in _BLOCK_TAG_TRAITS:
            self._end_block()
            if not is_closing:
                self._start(tag, raw_attrs, first_child)
            elif self._open[tag]:
                while self._close() != tag:
                    pass
        elif tag in _LINE_BREAK_TAGS:
            if not self._muted_depth:
                self._end_block()
        elif tag and tag not in _VOID_TAGS:
            self._add_inline_tag(tag, raw_attrs, is_closing)

    def finish(self) -> Page:
        self._end_block()
        while self._stack:
            self._close()
        return self._page

    def _add_inline_tag(self, tag: str, raw_attrs: str, is_closing: bool) -> None:
        if self._muted_depth:
            if tag == self._muted_tag:
                self._muted_depth += -1 if is_closing else 1
        elif raw_attrs and not is_closing and _suppresses_inline_text(raw_attrs):
            self._muted_tag, self._muted_depth = tag, 1
        elif tag == "a":
            self._in_link = not is_closing and "href" in raw_attrs.lower()

    def _start(self, tag: str, raw_attrs: str, first_child: str) -> None:
        while self._stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close()
        parent = self._stack[-1]
        attrs = (
            _parse_attributes(raw_attrs)
            if raw_attrs and tag not in ("html", "body")
            else {}
        )
        traits = self._traits(tag, attrs)
        name = _name(attrs) if attrs else ""
        if traits & CONTAINER:
            # Identify an unnamed, non-semantic container by the tag of its first block-level child.
            label = name or (f"<{first_child}" if tag in ("div", "td") else "")
            kind = get_role_kind(_hash_role(f"<{tag} {label}", parent.role))
            sibling_index = parent.children_by_kind[kind] = (
                parent.children_by_kind.get(kind, -1) + 1
            )
            role = (kind << _ORDER_BITS) ^ sibling_index
        else:
            role = _hash_role(f"<{tag} {name}", parent.role)
        self._push(
            _OpenElement(tag, role, traits, parent.is_hidden or _is_hidden(attrs))
        )

    def _traits(self, tag: str, attrs: dict[str, str]) -> int:
        """Compute an element's traits from its tag, attributes and ancestors.

        A nested ``article`` is treated as a comment. A section id inside an article usually comes
        from the section's title, so it is only checked for advert and comment keywords.
        """
        traits = _BLOCK_TAG_TRAITS[tag]
        names = _get_element_names(attrs) if attrs else ()
        in_main_content = self._open["article"] or self._open["main"]
        if tag == "header" and not in_main_content:
            traits |= HEADER
        if tag == "article" and self._open["article"]:
            traits |= DOUBTFUL
        if names and not traits & (HEADING | MAIN):
            is_page_header = not in_main_content and any(
                _PAGE_HEADER.fullmatch(n.lower()) for n in names
            )
            is_article_section = (
                tag == "section"
                and self._open["article"]
                and names == [attrs.get("id")]
            )
            if attrs.get("role") == "main":
                traits |= MAIN
            elif is_page_header or _matches_keywords(
                names, _THIRD_PARTY_WORDS if is_article_section else _BOILERPLATE_WORDS
            ):
                traits |= DOUBTFUL
        return traits

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open[element.tag] += 1
        self._add_token(element.role, -element.traits)

    def _close(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._add_token(~element.role, -(element.traits | END))
        return element.tag

    def _end_block(self) -> None:
        self._muted_depth = 0
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._page.texts[len(self._page.roles)] = text
            non_link_length = max(len(text) - self._linked, 0)
            self._add_token(
                _hash_role(f">{text}", self._stack[-1].role), non_link_length
            )
            self._in_link = False
        self._pieces, self._linked = [], 0

    def _add_token(self, role: int, code: int) -> None:
        self._page.roles.append(role)
        self._page.codes.append(code)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _name(attrs: dict[str, str]) -> str:
    """Concatenate an element's first class and its id, stripping serial numbers."""
    first_class = re.sub("[0-9]{3,}", "", "".join(attrs.get("class", "").split()[:1]))
    return (first_class + re.sub("[0-9]+", "", attrs.get("id", ""))).lower()


def _get_element_names(attrs: dict[str, str]) -> list[str]:
    return [
        name for key in ("class", "id", "role") for name in attrs.get(key, "").split()
    ]


def _suppresses_inline_text(raw_attrs: str) -> bool:
    """Check whether an inline element is hidden or named as an advert.

    Other boilerplate keywords are ignored, since "comment" also occurs in syntax-highlighted code.
    """
    attrs = _parse_attributes(raw_attrs)
    return _is_hidden(attrs) or _matches_keywords(
        _get_element_names(attrs), _ADVERT_WORDS
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")


def _matches_keywords(names: list[str], keywords: frozenset[str]) -> bool:
    """Check whether any name contains a keyword and otherwise only generic words.

    For example, "top-ad" and "adSlot" match the advert keywords, but "ad-hoc" does not.
    """
    word_sets = (
        {word.lower() for word in _WORD_BOUNDARY.split(name) if word} for name in names
    )
    return any(
        words & keywords and words - keywords <= _GENERIC_WORDS for words in word_sets
    )


def _hash_role(label: str, parent_role: int) -> int:
    """Return a non-negative role hash, so its bitwise complement can represent the end tag."""
    return xxh3_64_intdigest(label.encode(), parent_role) >> 1
