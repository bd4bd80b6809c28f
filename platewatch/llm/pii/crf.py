"""A pairwise conditional random field (CRF) on a cyclic graph, using loopy belief propagation for inference and training.

Based on Sutton and McCallum, "Collective segmentation and labeling of distant entities in information extraction", 2004.
"""

import itertools
from typing import NamedTuple

import numpy as np

# Number of low bits of a feature hash used to index the weight matrix.
FEATURE_BITS = 18
# Placeholder for a dropped feature. Its weights stay zero.
NO_FEATURE = 0
MAX_SWEEPS = 30
# Later sweeps damp messages by half to prevent oscillation in the short cycles created by repeated phrases.
UNDAMPED_SWEEPS = 4
# A node sends new messages only after its belief in some label has changed by more than this.
TOLERANCE = 1e-3
# Number of edges or nodes processed per batch. Bounds the memory used in addition to beliefs and messages.
BUNDLE_SIZE = 2**17

_ROW_MASK = 2**FEATURE_BITS - 1


class Graph(NamedTuple):
    """Hashed ``features`` (one column per node) and edges from ``earlier`` to ``later`` nodes, typed by ``kind``."""

    features: np.ndarray
    earlier: np.ndarray
    later: np.ndarray
    kind: np.ndarray


class Weights(NamedTuple):
    """Log-potentials: ``unary`` is indexed by (feature, label), ``pairwise`` by (edge kind, earlier label, later label)."""

    unary: np.ndarray
    pairwise: np.ndarray


class Edges(NamedTuple):
    """The edges of a ``Graph``. Message passing is fastest when edges of the same kind are contiguous."""

    earlier: np.ndarray
    later: np.ndarray
    kind: np.ndarray


def propagate_beliefs(
    graph: Graph, weights: Weights, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-beliefs of all nodes and the log-messages of all edges, forward messages before backward ones."""
    beliefs = label_scores(graph.features, weights)
    messages, _ = run_sum_product(
        beliefs, Edges(graph.earlier, graph.later, graph.kind), weights, tolerance
    )
    return beliefs.T, messages.T


def label_scores(features: np.ndarray, weights: Weights) -> np.ndarray:
    """Return the unary log-potentials, with one row per label and one column per node."""
    return sum(weights.unary.take(row & _ROW_MASK, axis=0) for row in features).T.copy()


def run_sum_product(
    beliefs: np.ndarray, edges: Edges, weights: Weights, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, int]:
    """Run loopy sum-product, converting the output of ``label_scores`` to log-beliefs in place.

    Returns the log-messages and the number of nodes that had not converged after ``MAX_SWEEPS`` sweeps.

    Only nodes whose belief has changed send again, so converged regions cost almost nothing and each connected
    component's result is independent of the others. Updates are synchronous: all messages in a sweep are computed
    from the previous beliefs, so the result is also independent of how the edges are batched.
    """
    factors = np.exp(weights.pairwise)
    messages = np.zeros((len(beliefs), 2 * len(edges.kind)), beliefs.dtype)
    forward, backward = np.split(messages, 2, axis=1)
    bundles = [
        _Bundle(
            edges.earlier[batch],
            edges.later[batch],
            factors[edges.kind[batch.start]],
            forward[:, batch],
            backward[:, batch],
        )
        for batch in _slices_by_kind(edges.kind)
    ]
    is_active = np.ones(beliefs.shape[1], bool)
    last_probs = _softmax_by_label(beliefs)
    for sweep in range(MAX_SWEEPS):
        is_damped = sweep >= UNDAMPED_SWEEPS
        has_changed = _sync_changed_beliefs(
            beliefs,
            last_probs,
            _update_messages(bundles, beliefs, is_active, is_damped),
            tolerance,
        )
        is_active = (
            has_changed | _find_active_damped_senders(bundles, is_active, has_changed)
            if is_damped
            else has_changed
        )
        if not is_active.any():
            break
    return messages, int(has_changed.sum())


class _Bundle(NamedTuple):
    """A batch of edges of one kind, with the messages to their receivers (``sent``) and from them (``returned``)."""

    senders: np.ndarray
    receivers: np.ndarray
    factor: np.ndarray
    sent: np.ndarray
    returned: np.ndarray

    def both_ways(self) -> tuple["_Bundle", "_Bundle"]:
        return self, _Bundle(
            self.receivers, self.senders, self.factor.T, self.returned, self.sent
        )


def _slices_by_kind(kind: np.ndarray) -> list[slice]:
    starts = np.union1d(
        np.flatnonzero(kind[1:] != kind[:-1]) + 1, np.arange(0, len(kind), BUNDLE_SIZE)
    )
    return [
        slice(start, end) for start, end in itertools.pairwise([*starts, len(kind)])
    ]


def _update_messages(
    bundles: list[_Bundle], beliefs: np.ndarray, is_active: np.ndarray, is_damped: bool
) -> np.ndarray:
    """Update the outgoing messages of active nodes and their receivers' beliefs, and return the receivers' indices."""
    prev_beliefs = beliefs.copy()
    is_updated = np.zeros_like(is_active)

    def compute_messages(directed: _Bundle) -> tuple[_Bundle, np.ndarray, np.ndarray]:
        active_edges = np.flatnonzero(is_active.take(directed.senders))
        cavity = _softmax_by_label(
            prev_beliefs.take(directed.senders[active_edges], axis=1)
            - directed.returned[:, active_edges]
        )
        return (
            directed,
            active_edges,
            np.log(np.einsum("ab,ae->be", directed.factor, cavity)),
        )

    for bundle in bundles:
        for directed, active_edges, new_messages in list(
            map(compute_messages, bundle.both_ways())
        ):
            targets = directed.receivers[active_edges].astype(np.intp)
            is_updated[targets] = True
            for belief, stored, new in zip(
                beliefs, directed.sent, new_messages, strict=True
            ):
                old = stored.take(active_edges)
                stored[active_edges] = new = (new + old) / 2 if is_damped else new
                np.add.at(belief, targets, new - old)
    return np.flatnonzero(is_updated)


def _sync_changed_beliefs(
    beliefs: np.ndarray,
    last_probs: np.ndarray,
    updated_nodes: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of nodes that differ from ``last_probs`` by more than ``tolerance``, and update those entries in place."""
    has_changed = np.zeros(beliefs.shape[1], bool)
    for nodes in np.split(
        updated_nodes, range(BUNDLE_SIZE, len(updated_nodes), BUNDLE_SIZE)
    ):
        probs = _softmax_by_label(beliefs.take(nodes, axis=1))
        has_changed[nodes] = changed = (
            np.abs(probs - last_probs.take(nodes, axis=1)) > tolerance
        ).any(axis=0)
        last_probs[:, nodes[changed]] = probs[:, changed]
    return has_changed


def _find_active_damped_senders(
    bundles: list[_Bundle], was_active: np.ndarray, has_changed: np.ndarray
) -> np.ndarray:
    """Return a mask of nodes that must resend their damped messages because a receiver's belief is still changing."""
    has_changed_receiver = np.zeros_like(was_active)
    for bundle in bundles:
        for directed in bundle.both_ways():
            has_changed_receiver[
                directed.senders[has_changed.take(directed.receivers)]
            ] = True
    return has_changed_receiver & was_active


def fit(
    graph: Graph,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 80,
    learning_rate: float = 0.4,
    l2_penalty: float = 0.1,
) -> Weights:
    """Maximise the L2-regularised likelihood of ``labels`` with AdaGrad. ``shape`` is (edge kind count, label count).

    Loopy beliefs can oscillate between steps, so updates use a momentum of 0.5 and the weights are averaged over
    the second half of the epochs.
    """
    n_kinds, n_labels = shape
    used_rows, compact_features = np.unique(
        graph.features & _ROW_MASK, return_inverse=True
    )
    graph = graph._replace(features=compact_features.reshape(graph.features.shape))
    weights = Weights(
        np.zeros((len(used_rows), n_labels), np.float32),
        np.zeros((n_kinds, n_labels, n_labels), np.float32),
    )
    grad_sq_sums = [np.ones_like(param) for param in weights]
    velocities, weight_sums = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for epoch in range(epochs):
        grads = _compute_gradient(graph, labels, weights)
        grads.unary[used_rows == NO_FEATURE] = 0
        for param, grad, grad_sq_sum, velocity in zip(
            weights, grads, grad_sq_sums, velocities, strict=True
        ):
            grad = np.clip(grad - l2_penalty * param, -5, 5)
            grad_sq_sum += grad**2
            velocity += (grad - velocity) / 2
            param += learning_rate * velocity / np.sqrt(grad_sq_sum)
        if epoch >= epochs // 2:
            weight_sums = [
                total + param for total, param in zip(weight_sums, weights, strict=True)
            ]

    weights = Weights(*(total / (epochs - epochs // 2) for total in weight_sums))
    unary = np.zeros((2**FEATURE_BITS, n_labels), np.float32)
    unary[used_rows] = weights.unary
    return weights._replace(unary=unary)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of log-scores to probabilities."""
    # Transpose first: NumPy reduces one long axis much faster than many short ones.
    return _softmax_by_label(np.ascontiguousarray(scores.T)).T


def _softmax_by_label(scores: np.ndarray) -> np.ndarray:
    probs = scores - scores.max(axis=0)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=0)
    return probs


def _compute_gradient(graph: Graph, labels: np.ndarray, weights: Weights) -> Weights:
    """Return observed minus expected feature counts, estimating the expectations with belief propagation."""
    beliefs, messages = propagate_beliefs(graph, weights)
    n_features, n_labels = weights.unary.shape
    residuals = np.eye(n_labels)[labels] - softmax(beliefs)
    unary = [
        np.bincount(
            graph.features.ravel(), np.tile(column, len(graph.features)), n_features
        )
        for column in residuals.T
    ]

    forward, backward = np.split(messages.T, 2, axis=1)
    earlier_cavity = _softmax_by_label(beliefs.T.take(graph.earlier, axis=1) - backward)
    later_cavity = _softmax_by_label(beliefs.T.take(graph.later, axis=1) - forward)
    pair_indices = (graph.kind * n_labels + labels[graph.earlier]) * n_labels + labels[
        graph.later
    ]
    pairwise = (
        np.bincount(pair_indices, minlength=weights.pairwise.size)
        .reshape(weights.pairwise.shape)
        .astype(float)
    )
    for kind, factor in enumerate(np.exp(weights.pairwise)):
        first, second = (
            cavity.compress(graph.kind == kind, axis=1)
            for cavity in (earlier_cavity, later_cavity)
        )
        normalizers = (np.einsum("ab,ae->be", factor, first) * second).sum(axis=0)
        pairwise[kind] -= factor * np.einsum(
            "ae,be->ab", first / normalizers, second, dtype=float
        )
    return Weights(np.column_stack(unary), pairwise)
