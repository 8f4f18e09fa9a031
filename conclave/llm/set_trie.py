"""Trie-based set similarity join of two bounded blocks of sets whose elements share a global ordering."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from conclave.llm.words import counts_to_offsets


class EncodedSets(NamedTuple):
    """Ascending elements, numbered from 0. ``sizes`` also count elements left out for being in no other set."""

    elements: list[np.ndarray]
    sizes: np.ndarray


class Node(NamedTuple):
    """A trie node with the run of elements shared by all sets in its subtree, and pruning bounds for those sets."""

    run: np.ndarray
    most_left: int
    least_size: int
    ending_here: list[int]
    children: list["Node"]


def build(sets: EncodedSets) -> list[Node]:
    """Build a path-compressed trie and return the children of its root."""
    elements, root_children = sets.elements, []
    stack = [
        (
            root_children,
            sorted(
                range(len(elements)),
                key=lambda set_id: elements[set_id].astype(">u4").tobytes(),
            ),
            0,
        )
    ]
    while stack:
        siblings, set_ids, depth = stack.pop()
        for _, branch in groupby(set_ids, lambda set_id: elements[set_id][depth]):
            branch = list(branch)
            # The sets are sorted, so the common prefix of the first and last is common to all of them.
            first = elements[branch[0]]
            last = elements[branch[-1]]
            end = min(len(first), len(last))
            mismatches = np.flatnonzero(first[depth:end] != last[depth:end])
            end = depth + mismatches[0] if len(mismatches) else end
            max_remaining = max(len(elements[set_id]) for set_id in branch) - end
            terminal_ids = [set_id for set_id in branch if len(elements[set_id]) == end]
            siblings.append(
                Node(
                    first[depth:end],
                    max_remaining,
                    sets.sizes[branch].min(),
                    terminal_ids,
                    [],
                )
            )
            stack.append((siblings[-1].children, branch[len(terminal_ids) :], end))
    return root_children


def join(
    indexed: EncodedSets, probes: EncodedSets, threshold: Fraction, owned: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of (indexed set, probe, overlap) rows for pairs with a Jaccard similarity of at least ``threshold``.

    All probes traverse the trie together. The overlap with a node's run is computed once for its whole subtree, and a
    probe is pruned as soon as too few elements remain on either side to reach the threshold. Only pairs whose first
    common element is ``owned`` are emitted, so tasks that own different elements never emit the same pair.
    """
    universe_size = len(owned)
    lengths = list(map(len, probes.elements))
    flat_elements = np.concatenate(probes.elements)
    probe_ids = np.repeat(np.arange(len(lengths)), lengths)
    probe_bitmap = np.zeros((universe_size, -(-len(lengths) // 8)), np.uint8)
    for probe_id, elements in enumerate(probes.elements):
        probe_bitmap[elements, probe_id // 8] |= 128 >> probe_id % 8
    sorted_keys = probe_ids * universe_size + flat_elements
    ends = counts_to_offsets(lengths)[1:]

    def meets_threshold(overlap, active, size):
        return overlap * (
            threshold.numerator + threshold.denominator
        ) >= threshold.numerator * (probes.sizes[active] + size)

    stack = [
        (node, np.arange(len(lengths)), np.zeros(len(lengths), np.int64))
        for node in build(indexed)
    ]
    while stack:
        node, active, parent_overlap = stack.pop()
        hits = np.unpackbits(probe_bitmap[node.run], axis=1)[:, active]
        overlap = parent_overlap + hits.sum(axis=0, dtype=np.int64)
        remaining = ends[active] - np.searchsorted(
            sorted_keys, active * universe_size + node.run[-1], side="right"
        )
        may_own_pair = (
            (parent_overlap > 0) | (overlap == 0) | owned[node.run[hits.argmax(axis=0)]]
        )
        is_candidate = may_own_pair & meets_threshold(
            overlap + np.minimum(remaining, node.most_left), active, node.least_size
        )
        active, overlap = active[is_candidate], overlap[is_candidate]
        if not len(active):
            continue
        for set_id in node.ending_here:
            is_match = meets_threshold(overlap, active, indexed.sizes[set_id])
            yield np.column_stack(
                [
                    np.full(np.count_nonzero(is_match), set_id),
                    active[is_match],
                    overlap[is_match],
                ]
            )
        stack.extend((child, active, overlap) for child in node.children)
