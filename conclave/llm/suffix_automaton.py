"""Suffix automaton (Blumer et al. 1985), stored as a transition table for vectorized matching with NumPy."""

import numpy as np

ALPHABET_SIZE = 256
# This byte never occurs in a reference. It pads lanes and ends a phrase without starting a new one.
PADDING = 0
# A cell packs a state above an 8-bit symbol, and n symbols need about 3n cells.
MAX_REFERENCE_LENGTH = 1 << 21
LOOK_BEHIND = 32


def build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Return a mapping from symbol to next state for each state. State 0 represents the empty string."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(edges: dict, link: int, length: int) -> int:
        transitions.append(edges)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in reference:
        suffix = last
        last = add_state({}, 0, lengths[last] + 1)
        while suffix >= 0 and symbol not in transitions[suffix]:
            transitions[suffix][symbol] = last
            suffix = links[suffix]
        if suffix < 0:
            continue
        links[last] = target = transitions[suffix][symbol]
        if lengths[target] > lengths[suffix] + 1:
            links[last] = links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[suffix] + 1
            )
            while suffix >= 0 and transitions[suffix][symbol] == target:
                transitions[suffix][symbol] = clone
                suffix = links[suffix]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique offset at which its symbols map to free cells. State 0 gets offset 0.

    Uses row displacement (Tarjan and Yao 1979).
    """
    occupied = bytearray()
    used_offsets = {0}
    offsets = [0] * len(transitions)
    search_start = ALPHABET_SIZE
    for state in sorted(
        range(1, len(transitions)), key=lambda state: -len(transitions[state])
    ):
        min_symbol, *other_symbols = sorted(transitions[state]) or [PADDING]
        occupied.extend(bytes(max(0, search_start + 4 * ALPHABET_SIZE - len(occupied))))
        offset = occupied.find(0, search_start) - min_symbol
        while offset in used_offsets or (
            other_symbols and any(occupied[offset + symbol] for symbol in other_symbols)
        ):
            offset = occupied.find(0, offset + min_symbol + 1) - min_symbol
        for symbol in min_symbol, *other_symbols:
            occupied[offset + symbol] = 1
        used_offsets.add(offset)
        offsets[state], search_start = offset, max(
            search_start, offset + min_symbol - LOOK_BEHIND
        )
    return offsets


def build_transition_table(reference: bytes) -> np.ndarray:
    """Pack the automaton into a flat array. Each state is an offset, and the cell at state + symbol stores that symbol
    and the next state if the transition exists.
    """
    transitions = build_transitions(reference)
    offsets = np.array(_assign_state_offsets(transitions))
    edge_list = [
        (state, symbol, target)
        for state, edges in enumerate(transitions)
        for symbol, target in edges.items()
    ]
    states, symbols, targets = np.array(edge_list, np.int64).reshape(-1, 3).T
    table = np.full(offsets.max() + ALPHABET_SIZE, PADDING, np.uint32)
    table[offsets[states] + symbols] = offsets[targets] << 8 | symbols
    return table


def count_phrases(table: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy parse of each lane (a column of bytes).

    A phrase is the longest match in the reference starting where the previous phrase ended, or a single symbol that
    does not occur in the reference.
    """
    states, n_extensions = np.zeros((2, lanes.shape[1]), np.uint32)
    # State 0 shares no cells with other states, so its missing transitions lead back to state 0.
    root_transitions = table[:ALPHABET_SIZE] >> 8
    for symbols in lanes:
        cells = table.take(states + symbols)
        extends_match = (
            (cells.astype(np.uint8) == symbols) & (states != 0) & (symbols != PADDING)
        )
        states = np.where(extends_match, cells >> 8, root_transitions.take(symbols))
        n_extensions += extends_match
    return np.count_nonzero(lanes, axis=0) - n_extensions
