"""Iterative-deepening A* search for the minimum-cost edits that make a segment of turns alternate roles correctly.

Based on Korf, "Depth-first iterative-deepening", 1985, with the transposition table of Reinefeld and Marsland, 1994.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

# Conversation states: no turns yet, after a system prompt, after a user turn, after an assistant turn, and complete.
EMPTY, PROMPTED, ASKED, ANSWERED, CLOSED = range(5)
_OPEN_STATES = (EMPTY, PROMPTED, ASKED, ANSWERED)

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATION_COST = 3
# A shape string encodes each row as the initial of its role followed by one of these status markers.
SOUND, TRUNCATED, UNUSABLE = ".", "~", "x"


class Transition(NamedTuple):
    """A transition to ``state``. It consumes its layer if ``advances`` is set, and may assign a turn a new ``role``."""

    label: str | int
    cost: int
    state: int
    advances: bool = True
    role: str | None = None


class SegmentPath(NamedTuple):
    """The minimum-cost path through a segment from ``entry`` to ``goal``, with the ``states`` at layer boundaries."""

    entry: int
    goal: int
    cost: int
    states: list[int]


# The transitions that one row or segment allows from each state, sorted by label.
Layer = Mapping[int, Sequence[Transition]]


class LayeredSearch:
    """Search for paths through ``layers`` that end in the ``goal`` state.

    A node's lower bound starts as the sum of the minimum transition cost of each remaining layer. When the search
    fails from a node, the transposition table raises its bound, so that no other path or later iteration expands it
    again with an insufficient budget.
    """

    def __init__(self, layers: Sequence[Layer], goal: int) -> None:
        self._layers, self._goal = layers, goal
        min_costs = (
            min(
                transition.cost
                for transitions in layer.values()
                for transition in transitions
                if transition.advances
            )
            for layer in layers
        )
        self._estimates = list(accumulate(reversed(list(min_costs)), initial=0))[::-1]
        self._failures: dict[tuple[int, int], float] = {}

    def first_cheapest(self, entry: int) -> list[Transition] | None:
        """Return the minimum-cost path from ``entry``, breaking ties by label order, or None if there is no path."""
        path = []
        while (budget := self._bound(0, entry)) < inf:
            if self._descend(0, entry, budget, path):
                return path[::-1]
        return None

    def _bound(self, depth: int, state: int) -> float:
        is_terminal = depth == len(self._layers)
        is_dead_end = (
            state != self._goal
            if is_terminal
            else state == CLOSED or self._goal < min(state, ASKED)
        )
        return (
            inf
            if is_dead_end
            else self._failures.get((depth, state), self._estimates[depth])
        )

    def _descend(
        self, depth: int, state: int, budget: float, reversed_path: list[Transition]
    ) -> bool:
        if depth == len(self._layers):
            return True
        min_cost = inf
        for transition in self._layers[depth].get(state, ()):
            node = depth + transition.advances, transition.state
            estimated_cost = transition.cost + self._bound(*node)
            if estimated_cost <= budget:
                if self._descend(*node, budget - transition.cost, reversed_path):
                    reversed_path.append(transition)
                    return True
                estimated_cost = transition.cost + self._bound(*node)
            min_cost = min(min_cost, estimated_cost)
        self._failures[depth, state] = min_cost
        return False


def edit_rows(
    shape: str, entry: int, goal: int
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the total cost, the edit codes, and each output turn's source row and new role (None where absent)."""
    path = LayeredSearch(_build_row_layers(shape, goal), goal).first_cheapest(entry)
    row_indices = accumulate((transition.advances for transition in path), initial=0)
    emitted = (
        (transition, row)
        for transition, row in zip(path, row_indices, strict=False)
        if transition.label in ("I", "K", "R")
    )
    turns = [
        (row if transition.advances else None, transition.role)
        for transition, row in emitted
    ]
    return (
        sum(transition.cost for transition in path),
        "".join(transition.label for transition in path),
        turns,
    )


def cross_rows(shape: str) -> list[SegmentPath]:
    """Return the minimum-cost path through the rows for each feasible pair of states, in ASCII order of edit codes."""
    return _find_segment_paths(
        {goal: _build_row_layers(shape, goal) for goal in (*_OPEN_STATES, CLOSED)}
    )


def merge_segment_paths(segments: Iterable[Sequence[SegmentPath]]) -> list[SegmentPath]:
    """Merge the paths of consecutive segments, treating each segment's paths as transitions labelled by rank."""
    layers = [
        {
            state: [
                Transition(rank, path.cost, path.goal)
                for rank, path in enumerate(paths)
                if path.entry == state
            ]
            for state in _OPEN_STATES
        }
        for paths in segments
    ]
    return _find_segment_paths(dict.fromkeys((*_OPEN_STATES, CLOSED), layers))


def _find_segment_paths(
    layers_by_goal: Mapping[int, Sequence[Layer]],
) -> list[SegmentPath]:
    labelled_paths = []
    for goal, layers in layers_by_goal.items():
        search = LayeredSearch(layers, goal)
        for entry in _OPEN_STATES:
            if path := search.first_cheapest(entry):
                states = [
                    entry,
                    *(transition.state for transition in path if transition.advances),
                ]
                segment_path = SegmentPath(
                    entry, goal, sum(transition.cost for transition in path), states
                )
                labelled_paths.append(
                    ([transition.label for transition in path], segment_path)
                )
    return [segment_path for _, segment_path in sorted(labelled_paths)]


def _build_row_layers(shape: str, goal: int) -> list[Layer]:
    """Build one layer per row. If ``goal`` is ``CLOSED``, add a final layer that inserts any missing trailing turns."""
    rows = zip(shape[::2], shape[1::2], strict=True)
    layers = [
        {
            state: _edit_transitions(state, role_initial, status)
            for state in _OPEN_STATES
        }
        for role_initial, status in rows
    ]
    if goal == CLOSED:
        close = Transition("", 0, CLOSED)
        layers.append(
            {
                state: [
                    close if state in (EMPTY, ANSWERED) else _insert_transition(state)
                ]
                for state in _OPEN_STATES
            }
        )
    return layers


def _insert_transition(state: int) -> Transition:
    role, next_state = ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)
    return Transition("I", INSERT_COST, next_state, advances=False, role=role)


def _edit_transitions(state: int, role_initial: str, status: str) -> list[Transition]:
    insertion = _insert_transition(state)
    penalty = TRUNCATION_COST * (status == TRUNCATED)
    transitions = [Transition("D", DELETE_COST, state), insertion]
    if status == UNUSABLE:
        return transitions
    if role_initial == insertion.role[0]:
        transitions.append(Transition("K", penalty, insertion.state))
    elif (state, role_initial) == (EMPTY, "s"):
        transitions.append(Transition("K", penalty, PROMPTED))
    return [
        *transitions,
        Transition("R", REROLE_COST + penalty, insertion.state, role=insertion.role),
    ]
