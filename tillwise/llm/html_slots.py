"""Match a page against its host's token classes and extract the article from the slots between their tokens."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from tillwise.llm.html_outline import (
    CONTAINER_TAGS,
    CLOSE,
    KIND_MASK,
    LANDMARK_TAGS,
    OPEN,
    TEXT_NODE,
    Element,
    Outline,
)

# Minimum share of its parent's variable prose that a container needs to count as holding the article.
DOMINANT_SHARE = 0.6
# Weight multipliers for a container with an article or main element, and for one with a title and text.
LANDMARK_PRIOR = 10
TITLE_PRIOR = 2
# Near-duplicate articles differ in less than this fraction of their prose, e.g. only by a date.
COPY_DIFFERENCE = 0.1

# Inside an article, fixed text counts as a notice only in these tags. Fixed headings and table cells are content.
_NOTICE_CONTAINER_TAGS = {"p", "div", "section", "center"}


@dataclass(slots=True)
class Arrangement:
    """A class's token ``order`` on one page, with the variable prose length in the slot after each token.

    ``occurs`` counts its occurrences within slot ``parent_slot`` of class ``parent``. It is ``valid`` if every
    occurrence has the same order and none crosses a slot boundary of another class.
    """

    parent: int | None = None
    parent_slot: int = 0
    order: list[int] = field(default_factory=list)
    slots: list[int] = field(default_factory=list)
    fixed_prose: int = 0
    occurs: int = 0
    valid: bool = True
    next_place: int = 0
    prose_before: int = 0


class TokenClasses:
    """A host's token equivalence classes, each identified by its smallest token."""

    def __init__(self, classes: Iterable[Sequence[int]]):
        self.class_of: dict[int, tuple[int, int]] = {}
        for tokens in classes:
            self.class_of |= dict.fromkeys(tokens, (min(tokens), len(tokens)))

    def arrange(
        self, tokens: Sequence[int], prose_lengths: Sequence[int]
    ) -> dict[int, Arrangement]:
        """Compute the order and nesting of each class on a page. Tokens in no class count as slot content."""
        by_class: dict[int, Arrangement] = {}
        stack, variable_prose = [], 0
        for token, prose_length in zip(tokens, prose_lengths, strict=True):
            if token not in self.class_of:
                variable_prose += prose_length
                continue
            class_id, size = self.class_of[token]
            if class_id not in by_class:
                by_class[class_id] = (
                    Arrangement(stack[-1], by_class[stack[-1]].next_place - 1)
                    if stack
                    else Arrangement()
                )
            current = by_class[class_id]
            if not current.valid:
                continue
            if current.next_place == 0:
                stack.append(class_id)
                current.occurs += 1
            else:
                while stack[-1] != class_id:
                    by_class[stack.pop()].valid = False
                current.slots[current.next_place - 1] += (
                    variable_prose - current.prose_before
                )
            if current.occurs == 1:
                current.order.append(token)
                current.slots.append(0)
            current.fixed_prose += prose_length
            current.valid = current.order[current.next_place] == token
            current.next_place, current.prose_before = (
                current.next_place + 1
            ) % size, variable_prose
            if current.next_place == 0 or not current.valid:
                stack.pop()
        for class_id in stack:
            by_class[class_id].valid = False
        return by_class


class Template:
    """A host's valid classes, each with its ordered ``tokens``, ``parent`` and mean prose lengths in ``slots``."""

    def __init__(self, classes: Iterable[Mapping]):
        self.expected = {min(entry["tokens"]): entry for entry in classes}
        self.classes = TokenClasses(entry["tokens"] for entry in self.expected.values())
        self.usual_prose = {
            class_id: _prose_per_element(entry)
            for class_id, entry in self.expected.items()
        }

    def match(self, outline: Outline) -> dict[int, float]:
        """Map the tokens of classes whose arrangement matches the template to their elements' mean prose length."""
        matched = {}
        by_class = self.classes.arrange(outline.tokens, outline.prose)
        candidates = {
            class_id: a
            for class_id, a in by_class.items()
            if a.valid and a.order == self.expected[class_id]["tokens"]
        }
        for class_id, arrangement in candidates.items():
            parent = self.expected[class_id].get("parent")
            if (
                arrangement.parent == parent or parent not in self.expected
            ) and not self._is_copy(class_id, candidates):
                matched |= self.usual_prose[class_id]
        return matched

    def _is_copy(self, class_id: int, by_class: Mapping[int, Arrangement]) -> bool:
        """Check whether a class comes from a duplicated article.

        Duplicates with their own markup form a class that fills its parent's largest slot with fixed text.
        """
        current = by_class[class_id]
        if current.parent not in by_class or by_class[current.parent].slots[
            current.parent_slot
        ] > sum(current.slots):
            return False
        parent_slots = self.expected[current.parent]["slots"]
        variable_prose = sum(self.expected[class_id]["slots"])
        return parent_slots[current.parent_slot] == max(
            parent_slots
        ) and variable_prose < COPY_DIFFERENCE * min(
            max(parent_slots), current.fixed_prose
        )


def extract_main_text(html: str | None, template: Template) -> tuple[str, int]:
    """Return the article text and the number of page tokens matched by the template."""
    outline = Outline(html)
    matched = template.match(outline)
    # If all of a host's pages duplicate one article, the template includes the article itself, so retry without it.
    text = _PageSlots(outline, matched).article() or _PageSlots(outline, {}).article()
    return text, sum(token in matched for token in outline.tokens)


class _PageSlots:
    """A page and its matched template tokens. With no matches, extraction relies on the page alone."""

    def __init__(self, outline: Outline, matched: Mapping[int, float]):
        self.outline, self.matched = outline, matched
        variable_prose = (
            0 if token in matched else length
            for token, length in zip(outline.tokens, outline.prose, strict=True)
        )
        self.prose_so_far = list(accumulate(variable_prose))
        self.all_prose_so_far = list(accumulate(outline.prose))

    def article(self) -> str:
        """Descend to the smallest container that holds the article, and join its title and text blocks."""
        container, title = self.outline.root, None
        while container.name != "article" and (inner := self._dominant_box(container)):
            titles = [
                child
                for child in container.children
                if child.end < inner.start and "h1" in child.holds
            ]
            container, title = inner, next(filter(self._prose, reversed(titles)), title)
        if self.matched and not self._prose(container):
            return ""
        blocks = self._blocks(container)
        if title and "h1" not in container.holds:
            blocks = self._blocks(title) + blocks
        return " ".join(blocks)

    def _dominant_box(self, parent: Element) -> Element | None:
        candidates = [
            child
            for child in parent.children
            if self._prose(child) or "article" in child.holds
        ]
        weights = [self._weight(child) for child in candidates]
        if not any(weights):
            return None
        best = candidates[weights.index(max(weights))]
        direct_prose = self._prose(parent) - sum(map(self._prose, candidates))
        if best.name not in CONTAINER_TAGS or max(weights) < DOMINANT_SHARE * (
            sum(weights) + direct_prose
        ):
            return None
        if best.name in LANDMARK_TAGS and "h1" in best.holds:
            return best
        siblings = [child for child in candidates if child is not best]
        is_repeated = any(child.token == best.token for child in siblings)
        has_adjacent_text = (
            direct_prose
            or any(child.name not in CONTAINER_TAGS for child in siblings)
            or siblings
            and not best.children
        )
        return (
            None
            if is_repeated or has_adjacent_text and _content_prior(best) == 1
            else best
        )

    def _weight(self, element: Element) -> float:
        prose_length = (
            self.matched.get(element.token)
            or self._prose(element)
            or self._fixed_prose(element)
        )
        return prose_length * _content_prior(element)

    def _prose(self, element: Element) -> int:
        return self.prose_so_far[element.end] - self.prose_so_far[element.start]

    def _fixed_prose(self, element: Element) -> int:
        return (
            self.all_prose_so_far[element.end]
            - self.all_prose_so_far[element.start]
            - self._prose(element)
        )

    def _blocks(self, root: Element) -> list[str]:
        """Return the text blocks under ``root``, excluding template notices.

        A subtree of mostly fixed text is treated as a duplicated article and kept in full.
        """
        tokens = self.outline.tokens[root.start : root.end]
        texts = self.outline.texts[root.start : root.end]
        has_notices = (
            0
            < self._fixed_prose(root)
            < self.matched.get(root.token, self._prose(root))
        )
        stack = list(root.children) if has_notices else []
        while stack:
            element = stack.pop()
            if element.name in _NOTICE_CONTAINER_TAGS and not self._prose(element):
                for index in range(
                    element.start - root.start, element.end - root.start
                ):
                    if tokens[index] in self.matched:
                        texts[index] = ""
            else:
                stack += element.children
        return [text for text in texts if text]


def _content_prior(element: Element) -> int:
    has_landmark = not element.holds.isdisjoint(LANDMARK_TAGS)
    has_title_and_text = element.holds >= {"h1", TEXT_NODE}
    return LANDMARK_PRIOR**has_landmark * TITLE_PRIOR**has_title_and_text


def _prose_per_element(entry: Mapping) -> dict[int, float]:
    """Map each opening token of a class to the sum of the slots within its element, and other tokens to 0."""
    offsets = dict(
        zip(entry["tokens"], accumulate(entry["slots"], initial=0), strict=False)
    )
    return {
        token: offsets[token | CLOSE] - offset if token & KIND_MASK == OPEN else 0
        for token, offset in offsets.items()
    }
