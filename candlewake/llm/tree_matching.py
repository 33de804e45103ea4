"""Simple tree matching (Yang, 1991), exact for any number of siblings.

Identical subtrees are interned to one id so they are compared only once, and a common prefix of siblings is
matched directly. The remaining siblings are aligned with a full dynamic programming (DP) table. This takes
O(m * n) time for lists of length m and n, but only a few rows of the table are in memory at a time.
"""

from collections import defaultdict
from collections.abc import Generator, Iterator, Sequence
from math import isqrt
from typing import NamedTuple, Protocol

import numpy as np

# Limits memory use without affecting results: evicted matchings are recomputed.
_MAX_CACHE_SIZE = 100_000


class Tree(Protocol):
    tag: str
    names: frozenset[str]
    children: Sequence["Tree"]


class _Shape(NamedTuple):
    """A subtree's structure. `forest` is the interned id of its list of child shapes, or 0 for a leaf."""

    tag: str
    names: frozenset[str]
    forest: int


class _Matching(NamedTuple):
    """An alignment of two sibling lists.

    Each pair is `(slot index, node index, child matching)`. If `pairs` is None, the lists are identical and
    match by position.
    """

    score: int
    pairs: list[tuple[int, int, "_Matching"]] | None


_EMPTY_MATCHING = _Matching(0, [])


def match_trees(slot: Tree, node: Tree) -> tuple[int, list[tuple[Tree, Tree]]]:
    """Return the score and `(node, slot)` pairs of the best matching that preserves ancestry and sibling order.

    Elements match if they have the same tag and either share a name or both have no names. A pair scores 2 if
    the name sets are equal, and 1 otherwise. Ties are broken in favor of earlier slots, then earlier nodes.
    """
    matcher = _Matcher()
    best = matcher.match(matcher.number(slot), matcher.number(node))
    matched, stack = [], [([slot], [node], best)]
    while stack:
        slots, nodes, matching = stack.pop()
        pairs = (
            [(i, i, matching) for i in range(len(nodes))]
            if matching.pairs is None
            else matching.pairs
        )
        for row, column, child_matching in pairs:
            matched.append((nodes[column], slots[row]))
            stack.append((slots[row].children, nodes[column].children, child_matching))
    return best.score, matched


class _Matcher:
    def __init__(self) -> None:
        self._numbers: dict[tuple[_Shape, ...], int] = {(): 0}
        self._forests, self._sizes = [()], [0]

    def number(self, root: Tree) -> int:
        """Intern the tree and return the id of the forest containing only `root`."""
        trees, shapes = [root], {}
        for tree in trees:
            trees += tree.children
        for tree in reversed(trees):
            shapes[tree] = _Shape(
                tree.tag,
                tree.names,
                self._numbered(tuple(map(shapes.pop, tree.children))),
            )
        return self._numbered((shapes[root],))

    def match(self, slot_forest: int, node_forest: int) -> _Matching:
        """Match two forests by running `_align` and its subproblems on an explicit stack, with memoization."""
        cache, result = {}, None
        stack = [((slot_forest, node_forest), self._align(slot_forest, node_forest))]
        while stack:
            try:
                subproblem = stack[-1][1].send(result)
            except StopIteration as stop:
                if len(cache) >= _MAX_CACHE_SIZE:
                    cache.clear()
                result = cache[stack.pop()[0]] = stop.value
            else:
                if (result := cache.get(subproblem)) is None:
                    stack.append((subproblem, self._align(*subproblem)))
        return result

    def _numbered(self, forest: tuple[_Shape, ...]) -> int:
        forest_id = self._numbers.setdefault(forest, len(self._forests))
        if forest_id == len(self._forests):
            self._forests.append(forest)
            self._sizes.append(sum(1 + self._sizes[shape.forest] for shape in forest))
        return forest_id

    def _align(
        self, slot_forest: int, node_forest: int
    ) -> Generator[tuple[int, int], _Matching, _Matching]:
        """Align two sibling lists. Yields pairs of child forest ids and receives their matchings via `send`."""
        slots = self._forests[slot_forest]
        nodes = self._forests[node_forest]
        pairs = []
        for i, (slot, node) in enumerate(zip(slots, nodes)):
            # Two identical trees cannot score higher with any other match, so pairing them greedily is optimal.
            if slot != node:
                break
            pairs.append((i, i, _Matching(2 * self._sizes[node.forest], None)))

        prefix_len = len(pairs)
        shape_ids = {
            node: shape_id
            for shape_id, node in enumerate(dict.fromkeys(nodes[prefix_len:]))
        }
        by_name = defaultdict(list)
        candidates_by_slot = {}
        for node in shape_ids:
            for name in node.names or [None]:
                by_name[node.tag, name].append(node)
        for slot in dict.fromkeys(slots[prefix_len:]):
            candidates = {
                shape_ids[node]: node
                for name in slot.names or [None]
                for node in by_name[slot.tag, name]
            }
            scores, matchings = [], []
            for node in candidates.values():
                matchings.append(
                    (yield slot.forest, node.forest)
                    if slot.forest and node.forest
                    else _EMPTY_MATCHING
                )
                scores.append(_pair_score(slot, node, matchings[-1]))
            if candidates:
                candidates_by_slot[slot] = (
                    np.array([list(candidates), scores], np.int32),
                    matchings,
                )

        rows = [
            row
            for row in range(prefix_len, len(slots))
            if slots[row] in candidates_by_slot
        ]
        columns = np.array([shape_ids[node] for node in nodes[prefix_len:]], np.intp)
        for index, column in _backtrack_pairs(
            [candidates_by_slot[slots[row]][0] for row in rows], columns
        ):
            (candidates, _), matchings = candidates_by_slot[slots[rows[index]]]
            pairs.append(
                (
                    rows[index],
                    prefix_len + column,
                    matchings[(candidates == columns[column]).argmax()],
                )
            )
        return _Matching(
            sum(
                _pair_score(slots[i], nodes[j], child_matching)
                for i, j, child_matching in pairs
            ),
            pairs,
        )


def _pair_score(slot: _Shape, node: _Shape, child_matching: _Matching) -> int:
    return child_matching.score + 1 + (slot.names == node.names)


def _backtrack_pairs(
    rows: list[np.ndarray], columns: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the matched `(row, column)` pairs on the optimal path, in reverse order.

    Each column is a shape id, and each row holds its compatible shape ids and their scores. The forward pass
    checkpoints one DP row per block of rows, and the backward pass recomputes each block from its checkpoint.
    """
    stride = isqrt(len(rows)) + 8
    checkpoints = [np.zeros(len(columns) + 1, np.int32)]
    for stop in range(stride, len(rows), stride):
        checkpoints.append(
            _build_score_table(checkpoints[-1], rows[stop - stride : stop], columns)[
                -1
            ].copy()
        )
    column = len(columns)
    for start in reversed(range(0, len(rows), stride)):
        dp = _build_score_table(
            checkpoints.pop(), rows[start : start + stride], columns
        )
        for row in range(len(dp) - 1, 0, -1):
            if dp[row, column] > dp[row - 1, column]:
                column = int(dp[row].searchsorted(dp[row, column])) - 1
                yield start + row - 1, column


def _build_score_table(
    initial_row: np.ndarray, rows: list[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    """Build the DP table, where `[i, j]` is the best score over the first j columns, i rows after `initial_row`."""
    dp = np.zeros((len(rows) + 1, len(initial_row)), np.int32)
    dp[0] = initial_row
    for prev_row, current_row, (shape_ids, scores) in zip(dp, dp[1:], rows):
        score_by_shape = np.zeros(len(columns), np.int32)
        score_by_shape[shape_ids] = scores
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + score_by_shape[columns]),
            out=current_row[1:],
        )
    return dp
