"""Detect the article region of a single page, using its site's template when available.

The result is a per-page estimate. For sites with a template, ``html_template`` uses these
estimates as votes for the article slots.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import filterfalse, takewhile
from operator import attrgetter, or_

from aeromart.llm import html_tokens as T
from aeromart.llm.html_tokens import Page, get_role_kind

# Per-character weight multipliers for text in an ``article`` element, in a repeating record (such
# as a comment or teaser), under each ``DOUBTFUL`` ancestor, and in the site template.
_ARTICLE_WEIGHT = 4
_RECORD_WEIGHT = 0.25
_DOUBTFUL_WEIGHT = 0.1
_CONSTANT_WEIGHT = 0.001

_BOILERPLATE_HINTS = T.BOILERPLATE | T.HEADER | T.DOUBTFUL


@dataclass(slots=True, eq=False)
class Node:
    """An element or text block spanning tokens ``start`` to ``end``.

    ``container`` is the nearest container ancestor. ``holds`` combines the traits of the node and
    its descendants, and ``within`` those of the node and its ancestors. Among the node and its
    ancestors, ``doubts`` counts the ``DOUBTFUL`` elements, and ``last_hint`` is the start index of
    the nearest one with a boilerplate hint.
    """

    start: int
    end: int
    traits: int
    parent: "Node | None"
    container: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    holds: int = 0
    within: int = 0
    doubts: int = 0
    last_hint: int = -1
    blocks: int = 0
    weight: float = 0

    def __contains__(self, other: "Node") -> bool:
        return self.start <= other.start <= self.end

    def and_ancestors(self) -> Iterator["Node"]:
        node = self
        while node is not None:
            yield node
            node = node.parent


class Outline:
    """A page's element tree, weighted by the amount of page-specific prose.

    ``template`` holds the roles in the site template, ``records`` the token indexes of text in
    repeating records, and ``fixed_kinds`` the container kinds that occur a fixed number of times.
    """

    def __init__(
        self,
        page: Page,
        template: Collection[int] = (),
        records: Collection[int] = (),
        fixed_kinds: Collection[int] = (),
    ):
        self._page, self._template = page, template
        self._records = records
        self._fixed_kinds = fixed_kinds
        self._nodes = _build_tree(page)
        self.texts = [node for node in self._nodes if not node.traits]
        self._visible = [text for text in self.texts if not text.within & T.BOILERPLATE]
        if template and self._is_one_story():
            self._template = ()

    def is_constant(self, text: Node) -> bool:
        return self._page.roles[text.start] in self._template

    def declared_article(self) -> Node | None:
        """Return the ``article`` element with an ``h1`` and no boilerplate hint, if unique."""
        candidates = [
            node
            for node in self._nodes
            if node.traits & T.ARTICLE
            and node.holds & T.HEADLINE
            and node.last_hint < 0
        ]
        return candidates[0] if len(candidates) == 1 else None

    def article(self) -> list[Node]:
        """Return the text blocks of the core element and related content, excluding boilerplate."""
        self._weigh()
        core = self.declared_article() or self._core()
        core_texts = [text for text in self._visible if text in core]
        if not core_texts:
            return []
        max_doubts = max(core_texts, key=lambda text: text.weight).doubts
        header_starts = self._story_headers(core)
        candidates = [
            text
            for text in self._visible
            if text.doubts <= max_doubts
            and (not text.within & T.HEADER or text.last_hint in header_starts)
        ]
        headline = self._headline(core, candidates)
        first, last = self._extent(core, headline)

        def is_article_text(text: Node) -> bool:
            if text in core or text is headline:
                return True
            if not first <= text.start <= last:
                return False
            # Outside the core, a container of links or records is a menu or a comment section.
            container = text.container
            is_in_flow = (
                core in container
                or container.traits & (T.SECTION | T.TABLE)
                or container.within & T.HEADER
            )
            return bool(is_in_flow) or (
                container.weight > 0 and text.start not in self._records
            )

        return list(filter(is_article_text, candidates))

    def _is_one_story(self) -> bool:
        """Check whether the site's pages are versions of one article, so shared text is content."""
        constant_texts = [text for text in self._visible if self.is_constant(text)]
        variable_texts = [text for text in self._visible if not self.is_constant(text)]
        if not constant_texts or any(
            text.within & T.HEADING for text in variable_texts
        ):
            return False
        constant_traits, variable_traits = (
            reduce(or_, (text.within for text in texts if text.last_hint < 0), 0)
            for texts in (constant_texts, variable_texts)
        )
        content_mask = T.ARTICLE | T.MAIN
        has_shared_headline = any(
            text.within & content_mask and text.within & T.HEADLINE
            for text in constant_texts
        )
        return (
            has_shared_headline
            or not variable_traits
            or bool(
                constant_traits & content_mask and not variable_traits & content_mask
            )
        )

    def _is_whole_page(self, node: Node) -> bool:
        return node.blocks == self._nodes[0].blocks

    def _story_headers(self, core: Node) -> set[int]:
        """Return header start indexes for the core and its ancestors, excluding page-level ones."""
        ancestors = filterfalse(self._is_whole_page, core.and_ancestors())
        return {
            child.start
            for node in ancestors
            for child in node.children
            if child.traits & T.HEADER
        }

    def _weigh(self) -> None:
        """Compute the weight of every node.

        ``DOUBTFUL`` text gets zero weight if the page has a titled article without it. Otherwise it
        is only down-weighted.
        """
        body_texts = [text for text in self._visible if not text.within & T.HEADER]
        variable_texts = [text for text in body_texts if not self.is_constant(text)]
        title_doubts = {
            text.doubts
            for text in variable_texts
            if text.within & (T.HEADING | T.ARTICLE)
        }
        prose_doubts = {text.doubts for text in variable_texts if self._is_prose(text)}
        max_doubts = min(title_doubts & prose_doubts, default=len(self._nodes))
        for text in body_texts:
            text.weight = (
                self._page.codes[text.start]
                * (_ARTICLE_WEIGHT if text.within & T.ARTICLE else 1)
                * (_RECORD_WEIGHT if text.start in self._records else 1)
                * (_CONSTANT_WEIGHT if self.is_constant(text) else 1)
                * (_DOUBTFUL_WEIGHT**text.doubts if text.doubts <= max_doubts else 0)
            )
        for node in self._nodes[:0:-1]:
            node.parent.weight += node.weight

    def _is_prose(self, text: Node) -> bool:
        return self._page.codes[text.start] > 0 and not text.within & T.HEADING

    def _core(self) -> Node:
        """Find the core content element by descending into the highest-weighted container kind.

        Stop when that kind has several elements, at an ``article``, when the current element's own
        paragraphs weigh at least as much, or before a table next to prose (data, not layout).
        """
        node = self._nodes[0]
        while not node.traits & T.ARTICLE:
            containers_by_kind = defaultdict(list)
            paragraphs = []
            for child in node.children:
                if child.weight:
                    (
                        containers_by_kind[self._kind(child)]
                        if child.traits & T.CONTAINER
                        else paragraphs
                    ).append(child)
            best_group = max(containers_by_kind.values(), key=_total_weight, default=[])
            if len(best_group) != 1 or _total_weight(best_group) <= _total_weight(
                paragraphs
            ):
                break
            if (
                best_group[0].traits & T.TABLE
                and _total_weight(paragraphs) >= 1
                and not self._is_whole_page(node)
            ):
                break
            (node,) = best_group
        return node

    def _kind(self, container: Node) -> tuple[int, int | None]:
        """Return a grouping key, which is unique for each fixed-count layout container."""
        kind = get_role_kind(self._page.roles[container.start])
        is_layout = kind in self._fixed_kinds and not container.traits & (
            T.SECTION | T.ARTICLE
        )
        return kind, container.start if is_layout else None

    def _headline(self, core: Node, candidates: list[Node]) -> Node | None:
        """Return the core's first ``h1``, or else the last non-template ``h1`` before the core."""
        headlines = [text for text in candidates if text.within & T.HEADLINE]
        preceding = [
            h for h in headlines if h.start < core.start and not self.is_constant(h)
        ]
        return next(
            (text for text in headlines if text in core),
            preceding[-1] if preceding else None,
        )

    def _extent(self, core: Node, headline: Node | None) -> tuple[int, int]:
        """Return the first and last token indexes of the article containing the core.

        Unless the markup declares the article, use the nearest enclosing element with a title,
        falling back to the largest one that does not span the whole page.
        """
        ancestors = list(core.and_ancestors())
        main = next((node for node in ancestors if node.traits & T.MAIN), None)
        candidates = [core, *filterfalse(self._is_whole_page, ancestors[1:])]
        article = core if core.traits & T.ARTICLE else main
        article = article or next(filter(self._is_titled, candidates), candidates[-1])
        first, last = article.start, article.end
        is_complete = article.traits & T.ARTICLE and (
            headline is None or self._is_titled(article)
        )
        if not (article is main or is_complete or article.holds & T.HEADLINE):
            first, last = _extend_to_adjacent_paragraphs(article)

        if headline is not None and headline.start < first:
            common_ancestor = next(node for node in ancestors if headline in node)
            if (
                not self._is_whole_page(common_ancestor)
                or headline.container is common_ancestor
            ):
                first = headline.start
            if not self._is_whole_page(common_ancestor) and not article.traits & (
                T.ARTICLE | T.MAIN
            ):
                last = common_ancestor.end
        return first, last

    def _is_titled(self, node: Node) -> bool:
        """Check for an ``h1`` or a leading heading. A section's subheading is not a title."""
        first_text = self.texts[
            bisect_left(self.texts, node.start, key=attrgetter("start"))
        ]
        has_heading = first_text.within & T.HEADING and not node.traits & T.SECTION
        return bool(node.holds & T.HEADLINE or has_heading)


def _total_weight(nodes: list[Node]) -> float:
    return sum(node.weight for node in nodes)


def _extend_to_adjacent_paragraphs(core: Node) -> tuple[int, int]:
    """Extend the token range to adjacent paragraphs, as a core with no headline may be partial."""
    *_, wrapper = takewhile(
        lambda node: node.blocks == core.blocks, core.and_ancestors()
    )
    if wrapper.parent is None:
        return core.start, core.end
    siblings = [node for node in wrapper.parent.children if node.blocks]
    position = siblings.index(wrapper)

    def find_boundary(neighbours: list[Node]) -> Node:
        return [
            wrapper,
            *takewhile(lambda node: not node.traits & T.CONTAINER, neighbours),
        ][-1]

    return (
        find_boundary(siblings[:position][::-1]).start,
        find_boundary(siblings[position + 1 :]).end,
    )


def _build_tree(page: Page) -> list[Node]:
    """Return all nodes in document order, ignoring boilerplate hints on wrappers of ``main``."""
    nodes, current = [], None
    for index, code in enumerate(page.codes):
        traits = max(-code, 0)
        if traits & T.END:
            closed, current = current, current.parent
            closed.end = index
            if current is not None:
                current.holds |= closed.holds
                current.blocks += closed.blocks
            continue
        node = Node(
            index,
            index,
            traits,
            current,
            holds=traits,
            within=traits,
            blocks=not traits,
        )
        nodes.append(node)
        if current is not None:
            current.children.append(node)
            current.blocks += node.blocks
        if traits:
            current = node

    for node in nodes[1:]:
        traits, parent = node.traits, node.parent
        if traits & T.FORM and not node.holds & (T.HEADLINE | T.ARTICLE):
            traits |= T.DOUBTFUL
        if node.holds & T.MAIN:
            traits &= ~_BOILERPLATE_HINTS
        node.container = parent if parent.traits & T.CONTAINER else parent.container
        node.within = parent.within | traits
        node.doubts = parent.doubts + bool(traits & T.DOUBTFUL)
        node.last_hint = node.start if traits & _BOILERPLATE_HINTS else parent.last_hint
    return nodes
