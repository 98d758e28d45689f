"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The automaton's arcs are labelled with tokens, and it accepts exactly the token sequences that BPE
produces. It starts as a single state with a self-loop for every byte. Each merge `(u, v)` then adds a gadget:
an arc `uv` parallel to every path `u, v`, and a copy of the state after `u` that lacks the arc `v`, to which
all arcs `u` are redirected. Encoding a piece means finding the unique path whose labels concatenate to it.
Merges are never applied to the text itself.

All arcs of a token lead to the same state, and most states have most arcs, so the tables store only the
*missing* arcs. A gadget removes `v` and every token later built with `v` as its left operand.
Token columns are ordered so that those tokens form one contiguous interval.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np

from spanlake.llm.arrays import lengths_to_offsets

# The alphabet is the 256 byte values plus an end-of-piece variant of each.
SYMBOLS = 512
Tables = dict[str, np.ndarray]
# Minimum number of pieces for which a vectorized step is faster than the scalar loop.
_MIN_VECTORIZED_PIECES = 16


def compile_merges(merges: Sequence[tuple[int, int]]) -> Tables:
    """Build the automaton's lookup tables. Merge `n` creates token `SYMBOLS + n` from two earlier tokens."""
    num_tokens = SYMBOLS + len(merges)
    column, column_end = _assign_columns(merges)
    missing_arcs = [np.zeros((0, 2), np.int32)] * num_tokens
    token_symbols: dict[int, tuple[int, ...]] = {
        symbol: (symbol,) for symbol in range(SYMBOLS)
    }
    for token, (left, right) in enumerate(merges, SYMBOLS):
        gaps, low, high = missing_arcs[left], column[right], column_end[right][token]
        if (
            left not in token_symbols
            or right not in token_symbols
            or gaps.ravel().searchsorted(low, "right") % 2
        ):
            continue
        token_symbols[token] = token_symbols[left] + token_symbols[right]
        missing_arcs[token] = missing_arcs[right]
        before, after = gaps[:, 0].searchsorted([low, high])
        missing_arcs[left] = np.concatenate(
            [gaps[:before], np.array([[low, high]], np.int32), gaps[after:]]
        )

    # State 0 is the start state and has no missing arcs.
    states = {b"": 0}
    target = np.array(
        [states.setdefault(gaps.tobytes(), len(states)) for gaps in missing_arcs]
    )
    bounds = [
        np.frombuffer(gaps, np.int32).astype(np.int64) + state * num_tokens
        for gaps, state in states.items()
    ]
    return {
        "column": np.array(column),
        "target_row": target * num_tokens,
        "gap_bounds": np.concatenate(bounds),
        "length": np.array(
            [len(token_symbols.get(token, ())) for token in range(num_tokens)]
        ),
        **_compile_matcher(token_symbols, num_tokens),
    }


def find_paths(
    tables: Tables, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch of pieces, and return the concatenated tokens and each piece's token offsets.

    Every prefix of a piece matches exactly one path. Its last arc is the only token that ends at that position and
    has an arc from the state reached at the token's start. Pieces advance in lockstep, one symbol per vectorized step,
    until only the longest few remain. These are finished one at a time.
    """
    length = tables["length"]
    column = tables["column"]
    target_row = tables["target_row"]
    last_arc = np.zeros(len(symbols), np.int64)
    row_before = np.zeros(len(symbols), np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]

    pos = starts
    end = ends
    node = np.zeros(len(starts), np.int64)
    while len(pos) >= _MIN_VECTORIZED_PIECES:
        node = _advance_matcher(tables, node, symbols[pos])
        pending_pos, token = pos, tables["longest"][node]
        while len(pending_pos):
            last_arc[pending_pos] = token
            cell = row_before[pending_pos + 1 - length[token]] + column[token]
            arc_missing = tables["gap_bounds"].searchsorted(cell, "right") % 2 == 1
            pending_pos = pending_pos[arc_missing]
            token = tables["shorter"][token[arc_missing]]
        unfinished = pos + 1 < end
        pos = pos[unfinished] + 1
        end = end[unfinished]
        node = node[unfinished]
        row_before[pos] = target_row[last_arc[pos - 1]]
    arrays = tables | {
        "symbols": symbols,
        "last_arc": last_arc,
        "row_before": row_before,
    }
    for piece_state in zip(pos.tolist(), end.tolist(), node.tolist()):
        _advance_single_piece(
            SimpleNamespace(
                **{name: memoryview(values) for name, values in arrays.items()}
            ),
            *piece_state
        )

    on_path = np.zeros(len(symbols), bool)
    pos, start = ends - 1, starts
    while len(pos):
        on_path[pos] = True
        pos = pos - length[last_arc[pos]]
        pos, start = pos[pos >= start], start[pos >= start]
    return last_arc[on_path], lengths_to_offsets(on_path)[offsets]


def _advance_single_piece(
    view: SimpleNamespace, start: int, end: int, node: int
) -> None:
    """Run the remaining forward steps of `find_paths` for a single piece, without vectorization."""
    for pos in range(start, end):
        while True:
            key = node * SYMBOLS + view.symbols[pos]
            transition = bisect_right(view.step_keys, key) - 1
            if view.step_keys[transition] == key:
                break
            node = view.fallback[node]
        node = view.step_nodes[transition]
        token = view.longest[node]
        while (
            bisect_right(
                view.gap_bounds,
                view.row_before[pos + 1 - view.length[token]] + view.column[token],
            )
            % 2
        ):
            token = view.shorter[token]
        view.last_arc[pos] = token
        if pos + 1 < end:
            view.row_before[pos + 1] = view.target_row[token]


def _assign_columns(
    merges: Sequence[tuple[int, int]],
) -> tuple[list[int], list[dict[int, int]]]:
    """Assign columns in preorder: each token is followed by those built with it as their left operand, latest first.

    Also return, for each merge's right operand, the exclusive end column of the tokens built on it by that merge or later.
    """
    num_tokens = SYMBOLS + len(merges)
    subtree_size = [1] * num_tokens
    offset_in_parent = [0] * num_tokens
    widths_by_token: list[dict[int, int]] = [{} for _ in range(num_tokens)]
    for token in reversed(range(SYMBOLS, num_tokens)):
        left, right = merges[token - SYMBOLS]
        offset_in_parent[token] = subtree_size[left]
        subtree_size[left] += subtree_size[token]
        widths_by_token[right][token] = subtree_size[right]
    column = lengths_to_offsets(subtree_size[:SYMBOLS])[:-1].tolist()
    for token, (left, _) in enumerate(merges, SYMBOLS):
        column.append(column[left] + offset_in_parent[token])
    return column, [
        {merge: start + width for merge, width in widths.items()}
        for start, widths in zip(column, widths_by_token)
    ]


def _compile_matcher(
    token_symbols: dict[int, tuple[int, ...]], num_tokens: int
) -> Tables:
    """Build Aho-Corasick tables for the `longest` token ending at a symbol and each token's next `shorter` suffix."""
    children: list[dict[int, int]] = [{}]
    token_by_node = {}
    for token, symbols in token_symbols.items():
        node = 0
        for symbol in symbols:
            node = children[node].setdefault(symbol, len(children))
            if node == len(children):
                children.append({})
        token_by_node[node] = token

    fallback = [0] * len(children)
    longest = [0] * len(children)
    shorter = [0] * num_tokens
    queue = deque(children[0].values())
    while queue:
        node = queue.popleft()
        longest[node] = token_by_node.get(node, longest[fallback[node]])
        if node in token_by_node:
            shorter[token_by_node[node]] = longest[fallback[node]]
        for symbol, child in children[node].items():
            suffix = fallback[node]
            while symbol not in children[suffix]:
                suffix = fallback[suffix]
            fallback[child] = children[suffix][symbol]
            queue.append(child)

    transitions = sorted(
        (node * SYMBOLS + symbol, target)
        for node, arcs in enumerate(children)
        for symbol, target in arcs.items()
    )
    keys, nodes = zip(*transitions)
    tables = {
        "step_keys": keys,
        "step_nodes": nodes,
        "fallback": fallback,
        "longest": longest,
        "shorter": shorter,
    }
    return {name: np.array(values) for name, values in tables.items()}


def _advance_matcher(
    tables: Tables, node: np.ndarray, symbol: np.ndarray
) -> np.ndarray:
    next_node = np.empty_like(node)
    pending = np.arange(len(node))
    while len(pending):
        key = node * SYMBOLS + symbol
        transition = tables["step_keys"].searchsorted(key, "right") - 1
        next_node[pending] = tables["step_nodes"][transition]
        unmatched = tables["step_keys"][transition] != key
        pending = pending[unmatched]
        node = tables["fallback"][node[unmatched]]
        symbol = symbol[unmatched]
    return next_node
