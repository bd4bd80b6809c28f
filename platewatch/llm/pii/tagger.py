"""Trains the skip-chain CRF on annotated texts and decodes its predicted labels into spans."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from platewatch.llm.pii import crf, patterns
from platewatch.llm.pii.patterns import Span, pattern_spans
from platewatch.llm.pii.skip_chain import (
    CHAIN_KINDS,
    EDGE_KINDS,
    GraphBuilder,
    build_edges,
)

log = logging.getLogger(__name__)

LABELS = ("ordinary", "person", "address", "identifier", "secret")
KINDS = (*patterns.KINDS, *LABELS[1:])
# Minimum marginal probability a label needs for its token to be reported.
MIN_CONFIDENCE = 0.6


class Example(NamedTuple):
    """A training text, annotated with all its spans of the kinds in ``LABELS``."""

    text: str
    spans: Sequence[Span]


def train(examples: Sequence[Example]) -> crf.Weights:
    """Fit the CRF weights to annotated texts."""
    texts = [example.text for example in examples]
    graph, nodes = GraphBuilder().build(texts, list(map(pattern_spans, texts)))
    labels = np.zeros(len(nodes.text), np.int64)
    for text_id, example in enumerate(examples):
        node_slice = slice(*nodes.text.searchsorted([text_id, text_id + 1]))
        for kind, start, end in example.spans:
            labels[node_slice][
                (nodes.start[node_slice] < end) & (nodes.end[node_slice] > start)
            ] = LABELS.index(kind)
    graph = graph._replace(
        features=_drop_single_text_features(graph.features, nodes.text)
    )
    return crf.fit(graph, labels, (len(EDGE_KINDS), len(LABELS)))


def _drop_single_text_features(
    features: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Drop features that occur in only one text, so the CRF learns context cues instead of memorising names."""
    filtered = np.empty_like(features)
    for template_id, row in enumerate(features):
        _, first_indices, feature_ids = np.unique(
            row, return_index=True, return_inverse=True
        )
        other_text_counts = np.bincount(
            feature_ids, text_ids != text_ids[first_indices][feature_ids]
        )
        filtered[template_id] = np.where(
            other_text_counts[feature_ids] > 0, row, crf.NO_FEATURE
        )
    return filtered


class Tagger:
    """Detects PII in whole texts using the regex patterns and a trained CRF."""

    def __init__(self, weights: crf.Weights) -> None:
        self._weights = weights
        self._builder = GraphBuilder()

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans, ordered by ``KINDS`` and then by start. The CRF only adds to the regex matches."""
        spans_by_text = list(map(pattern_spans, texts))
        beliefs, nodes = self._builder.describe(
            texts, spans_by_text, partial(crf.label_scores, weights=self._weights)
        )
        edges = build_edges(nodes)
        if n_unconverged := crf.run_sum_product(beliefs, edges, self._weights)[1]:
            log.warning(
                "%d of %d words had not settled after %d sweeps.",
                n_unconverged,
                len(nodes.text),
                crf.MAX_SWEEPS,
            )
        labels = (crf.softmax(beliefs.T) >= MIN_CONFIDENCE).argmax(axis=1)

        merges_with_next = (nodes.end[:-1] == nodes.start[1:]) & (
            nodes.text[:-1] == nodes.text[1:]
        )
        merges_with_next[edges.earlier[np.isin(edges.kind, CHAIN_KINDS)]] = True
        merges_with_next &= labels[:-1] == labels[1:]
        is_start, is_end = labels > 0, labels > 0
        is_start[1:][merges_with_next] = is_end[:-1][merges_with_next] = False
        entities = zip(
            labels[is_start],
            nodes.text[is_start],
            nodes.start[is_start],
            nodes.end[is_end],
            strict=True,
        )
        for label, text_id, start, end in sorted(entities):
            spans_by_text[text_id].append(Span(LABELS[label], int(start), int(end)))
        return spans_by_text
