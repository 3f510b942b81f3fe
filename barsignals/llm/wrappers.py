"""Wrapper induction: merge a host's page trees into one template, with text frequencies for each slot.

Trees are aligned by simple tree matching (Yang, 1991). Each page starts as a single-page wrapper, and merging two
wrappers gives one with a bounded number of slots. Text frequencies are never truncated, so large sets of pages are
merged as shapes (label-only trees), which omit them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

from barsignals.llm.html_tree import PROSE_TAGS, TEXT, Node

# Size limit for a wrapper, unless its largest page is bigger. Rarer slots are pruned and left to subsequent wrappers.
MAX_SLOTS = 1000
# In long sibling lists, a node is only matched with nodes within this distance of its relative position.
ALIGNMENT_BAND_WIDTH = 64


@dataclass(slots=True, eq=False)
class Slot:
    """A position in a host's page template. Siblings of the same kind, such as paragraphs, share a slot.

    Attributes:
        pages: The number of pages that contain this slot.
        blocks: For a text slot, the number of distinct texts per page, summed over those pages.
        own_chars: For a text slot, the total number of non-link characters across those pages.
        texts: For a text slot, a mapping from text hash to page count.
        other_repeats: The total page count of texts that occur on multiple pages but are not listed in `texts`.
        nodes: In a single-page wrapper, the nodes that this slot represents.
    """

    label: str
    pages: int = 1
    blocks: int = 0
    own_chars: int = 0
    texts: dict[str, int] = field(default_factory=dict)
    other_repeats: int = 0
    children: list[Slot] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()


def text_hash(text: str) -> str:
    return xxhash.xxh3_64_hexdigest(text)


def build_page_wrapper(nodes: list[Node]) -> Slot:
    """Build the slot tree for a group of siblings of the same kind, or for a page's root node."""
    slot = Slot(nodes[0].label, nodes=nodes)
    if slot.label == TEXT:
        slot.own_chars = sum(node.own_chars for node in nodes)
        slot.texts = {text_hash(node.text): 1 for node in nodes}
        slot.blocks = len(slot.texts)
        return slot
    groups: list[list[Node]] = []
    last_group_by_label: dict[str, list[Node]] = {}
    for child in (child for node in nodes for child in node.children):
        # Sibling containers labeled only by their tag are layout columns rather than repeated list items.
        is_repeatable = (
            len(nodes) > 1
            or child.tag in PROSE_TAGS
            or child.tag == TEXT
            or child.label != child.tag
        )
        if is_repeatable and child.label in last_group_by_label:
            last_group_by_label[child.label].append(child)
        else:
            groups.append([child])
            last_group_by_label[child.label] = groups[-1]
    slot.children = [build_page_wrapper(group) for group in groups]
    return slot


def shape(wrapper: Slot) -> Slot:
    """Return a copy of the tree with only its labels and structure."""
    return Slot(wrapper.label, children=list(map(shape, wrapper.children)))


def match_trees(tree: Slot, other: Slot) -> list[tuple[Slot, Slot]]:
    """Return a maximum matching of two trees' slots that preserves labels, parents and sibling order."""
    if tree.label != other.label:
        return []
    left, right = tree.children, other.children
    # best[j] is the best matching so far against right[:j], stored as (size, linked list of matched pairs).
    best, band_end = [(0, None)] * (len(right) + 1), 0
    for i, child in enumerate(left):
        center = i * len(right) // len(left)
        low = max(center - ALIGNMENT_BAND_WIDTH, 0)
        high = min(center + ALIGNMENT_BAND_WIDTH, len(right))
        best[band_end + 1 : high + 1] = [best[band_end]] * (high - band_end)
        band_end, diagonal = high, best[low]
        for j in range(low, high):
            above = best[j + 1]
            pairs = match_trees(child, right[j])
            candidate = above if above[0] >= best[j][0] else best[j]
            if diagonal[0] + len(pairs) > candidate[0]:
                candidate = (diagonal[0] + len(pairs), (pairs, diagonal[1]))
            best[j + 1], diagonal = candidate, above
    matches = [(tree, other)]
    backpointer = best[band_end][1]
    while backpointer:
        pairs, backpointer = backpointer
        matches += pairs
    return matches


def merge(wrapper: Slot, other: Slot) -> Slot:
    """Merge `other` into `wrapper` in place. Unmatched slots are inserted after their nearest matched sibling."""
    matches = {source: target for target, source in match_trees(wrapper, other)}
    has_new_slots = False
    max_slots = max(MAX_SLOTS, *(len(list(tree.walk())) for tree in (wrapper, other)))
    for source, target in matches.items():
        target.pages += source.pages
        target.blocks += source.blocks
        target.own_chars += source.own_chars
        for digest, pages in source.texts.items():
            target.texts[digest] = target.texts.get(digest, 0) + pages
        previous = None
        for child in source.children:
            if child not in matches:
                target.children.insert(
                    target.children.index(previous) + 1 if previous else 0, child
                )
                has_new_slots = True
            previous = matches.get(child, child)
    if (
        has_new_slots
        and len(pages := sorted((slot.pages for slot in wrapper.walk()), reverse=True))
        > max_slots
    ):
        _prune_rare_slots(wrapper, max_slots, pages[max_slots])
    return wrapper


def find_unmatched_subtrees(
    matches: dict[Slot, Slot],
) -> Iterator[tuple[Slot, list[Slot]]]:
    """Yield a page's unmatched subtrees as (parent, siblings) pairs, with siblings grouped by label."""
    for parent in matches:
        unmatched_by_label: dict[str, list[Slot]] = {}
        for child in parent.children:
            if child not in matches:
                unmatched_by_label.setdefault(child.label, []).append(child)
        yield from ((parent, siblings) for siblings in unmatched_by_label.values())


def dumps(wrapper: Slot) -> bytes:
    return zlib.compress(
        json.dumps(_to_lists(wrapper), separators=(",", ":")).encode(), 1
    )


def loads(data: bytes) -> Slot:
    return _from_lists(json.loads(zlib.decompress(data)))


def _prune_rare_slots(wrapper: Slot, max_slots: int, page_threshold: int) -> None:
    """Keep slots whose page count exceeds `page_threshold`, then fill up to `max_slots` with ties, breadth-first."""
    remaining_capacity = max_slots - sum(
        slot.pages > page_threshold for slot in wrapper.walk()
    )
    queue = [wrapper]
    for slot in queue:
        retained_children = []
        for child in slot.children:
            remaining_capacity -= child.pages == page_threshold
            if child.pages > page_threshold or (
                child.pages == page_threshold and remaining_capacity > 0
            ):
                retained_children.append(child)
        slot.children = retained_children
        queue += retained_children


def _to_lists(slot: Slot) -> list:
    counts = [slot.pages, slot.blocks, slot.own_chars, slot.texts, slot.other_repeats]
    return [slot.label, *counts, list(map(_to_lists, slot.children))]


def _from_lists(fields: list) -> Slot:
    return Slot(*fields[:-1], children=list(map(_from_lists, fields[-1])))
