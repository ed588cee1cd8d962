"""Match a page against its site's equivalence classes and extract text from its article slots.

A template's container tags split a page into *slots*. Each slot is identified by the role of the
tag that precedes it.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from aeromart.llm import html_tokens as T
from aeromart.llm.html_regions import Node, Outline
from aeromart.llm.html_tokens import Page, get_role_kind

_TOKENS_PER_ELEMENT = 2


class Review(NamedTuple):
    """A page's misordered or badly nested roles, non-empty slots, and slots with article text."""

    misplaced: set[int]
    filled_slots: set[int]
    article_slots: set[int]


class CandidateClasses:
    """A site's equivalence classes, each with ``roles`` in typical order and a ``repeats`` flag."""

    def __init__(self, classes: Sequence[Mapping]):
        self._roles = [eq_class["roles"] for eq_class in classes]
        self._members = {
            role: (class_id, position)
            for class_id, roles in enumerate(self._roles)
            for position, role in enumerate(roles)
        }
        # Same-kind siblings in a single class occur a fixed number of times, so each is a distinct
        # part of the template. Siblings spread over several classes are list items.
        classes_by_kind = defaultdict(set)
        for role, (class_id, _) in self._members.items():
            classes_by_kind[get_role_kind(role)].add(class_id)
        self._fixed_kinds = {
            kind for kind, class_ids in classes_by_kind.items() if len(class_ids) == 1
        }
        self._is_record = [
            len(roles) > _TOKENS_PER_ELEMENT
            and (
                eq_class["repeats"] or get_role_kind(roles[0]) not in self._fixed_kinds
            )
            for eq_class, roles in zip(classes, self._roles)
        ]

    def review(self, page: Page) -> Review:
        misplaced, records = self.match(page)
        outline = Outline(page, self._members, records, self._fixed_kinds)
        slot_starts = _find_slot_starts(page, self._members)
        filled_slots, article_slots = (
            {page.roles[slot_starts[text.start]] for text in texts}
            for texts in (outline.texts, outline.article())
        )
        return Review(misplaced, filled_slots, article_slots)

    def match(self, page: Page) -> tuple[set[int], set[int]]:
        """Return the roles that violate order or nesting, and the indexes of tokens in records."""
        misplaced = self._out_of_order(page)
        misnested, records = self._nest(page, misplaced)
        return misplaced | misnested, records

    def _out_of_order(self, page: Page) -> set[int]:
        """Return the roles that are out of order in any occurrence of their class."""
        positions_by_class = defaultdict(list)
        for class_id, position in filter(None, map(self._members.get, page.roles)):
            positions_by_class[class_id].append(position)
        misplaced = set()
        for class_id, positions in positions_by_class.items():
            roles = self._roles[class_id]
            expected = list(range(len(roles)))
            for start in range(0, len(positions), len(roles)):
                if (occurrence := positions[start : start + len(roles)]) != expected:
                    misplaced.update(
                        roles[p]
                        for p in set(expected)
                        - _longest_increasing_subsequence(occurrence)
                    )
        return misplaced

    def _nest(self, page: Page, misplaced: set[int]) -> tuple[set[int], set[int]]:
        """Return the misnested roles and the indexes of tokens in records.

        Each occurrence of a class must lie within a single slot of its enclosing class.
        """
        class_sizes = [len(roles) for roles in self._roles]
        for role in misplaced:
            class_sizes[self._members[role][0]] -= 1
        misnested, records = set(), set()
        remaining = {}  # Remaining token count for each open class, outermost first.
        for index, role in enumerate(page.roles):
            if role not in self._members:
                if any(self._is_record[class_id] for class_id in remaining):
                    records.add(index)
            elif role not in misplaced and role not in misnested:
                class_id = self._members[role][0]
                remaining[class_id] = remaining.get(class_id, class_sizes[class_id]) - 1
                while next(reversed(remaining)) != class_id:
                    misnested.update(self._roles[remaining.popitem()[0]])
                if not remaining[class_id]:
                    remaining.popitem()
        return misnested, records


def main_text(
    page: Page, template: Collection[int], article_slots: Collection[int]
) -> str:
    """Extract the text in a page's ``article_slots``, stripping surrounding ``template`` text.

    Fall back to single-page detection if those slots are empty (as they are without a template) or
    miss the page's declared article, which means its layout differs from most of the site.
    """
    outline = Outline(page, template)
    slot_starts = _find_slot_starts(page, template)
    # Exclude boilerplate that is too rare to have its own slot, since voting did not cover it.
    blocks = [
        text
        for text in outline.texts
        if page.roles[slot_starts[text.start]] in article_slots
        and text.last_hint <= slot_starts[text.start]
    ]
    declared_article = outline.declared_article()
    if not any(declared_article is None or text in declared_article for text in blocks):
        blocks = outline.article()
    return "\n".join(
        page.texts[text.start] for text in _strip_template_text(page, outline, blocks)
    )


def _find_slot_starts(page: Page, template: Collection[int]) -> list[int]:
    """Return, for each token, the index of the tag that starts its slot."""
    starts, start = [], 0
    for index, (role, code) in enumerate(zip(page.roles, page.codes)):
        if code < 0 and -code & T.CONTAINER and role in template:
            start = index
        starts.append(start)
    return starts


def _strip_template_text(
    page: Page, outline: Outline, blocks: list[Node]
) -> list[Node]:
    """Remove template text from both ends of the article, and from menus and standalone containers.

    Other template text is kept as part of the article, such as recipe headings, table headers and
    field labels.
    """
    variable_texts = [text for text in blocks if not outline.is_constant(text)]
    if len(variable_texts) in (0, len(blocks)):
        return blocks

    content_containers = {text.container for text in variable_texts}
    label_value_pairs = {
        node.container
        for node in content_containers
        if node.container and node.container.blocks == 2
    }
    template_containers = {
        text.container for text in blocks if not text.within & T.HEADING
    } - content_containers
    template_containers = {
        node for node in template_containers if node.container not in label_value_pairs
    }

    def is_standalone_or_menu(text: Node) -> bool:
        container = text.container
        wraps_article = any(
            boundary in container
            for boundary in (variable_texts[0], variable_texts[-1])
        )
        is_standalone = container in template_containers and not (
            container.traits & (T.SECTION | T.TABLE) or wraps_article
        )
        return is_standalone or not (page.codes[text.start] or text.within & T.HEADING)

    filtered_blocks = [
        text
        for text in blocks
        if not (outline.is_constant(text) and is_standalone_or_menu(text))
    ]
    first = filtered_blocks.index(variable_texts[0])
    last = filtered_blocks.index(variable_texts[-1])
    while first and _introduces(filtered_blocks[first - 1], filtered_blocks[first]):
        first -= 1
    while last + 1 < len(filtered_blocks) and _are_sibling_items(
        filtered_blocks[last], filtered_blocks[last + 1]
    ):
        last += 1
    return filtered_blocks[first : last + 1]


def _introduces(text: Node, next_text: Node) -> bool:
    is_subheading = text.within & T.HEADING and not text.within & T.HEADLINE
    is_prose_heading = is_subheading and not next_text.within & T.HEADING
    return bool(is_prose_heading) or _are_sibling_items(text, next_text)


def _are_sibling_items(left: Node, right: Node) -> bool:
    """Check whether two blocks are items of the same list or are both table cells."""
    if left.container is not right.container:
        return bool(left.container.traits & right.container.traits & T.TABLE)
    grandparent = left.parent.parent
    return (
        grandparent is not None
        and grandparent is right.parent.parent
        and not grandparent.traits & T.CONTAINER
    )


def _longest_increasing_subsequence(values: Sequence[int]) -> set[int]:
    """Return the values of a longest strictly increasing subsequence."""
    tails, chains = [], [None]
    for value in values:
        length = bisect_left(tails, value)
        tails[length : length + 1] = [value]
        chains[length + 1 : length + 2] = [(value, chains[length])]
    subsequence, chain = set(), chains[-1]
    while chain:
        value, chain = chain
        subsequence.add(value)
    return subsequence
