"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.pii import crf, skip_chain
from platewatch.llm.pii.detection import detect_pii, mask_pii, train_on_corpus
from platewatch.llm.pii.examples import generate_synthetic_examples
from platewatch.llm.pii.patterns import pattern_spans
from platewatch.llm.pii.skip_chain import SAME, SIMILAR, SPACED, GraphBuilder
from platewatch.llm.pii.tagger import LABELS, Tagger, train
from tests.llm.corpus import sorted_rows, documents, edge_case_documents, random_text

RNG = random.Random(1)
NON_PII_TEXTS = [
    " ".join(f"{random_text(RNG, RNG.randint(3, 12)).capitalize()}." for _ in range(12))
    for _ in range(500)
]


@pytest.fixture(scope="module")
def weights():
    return train(generate_synthetic_examples(NON_PII_TEXTS[:400], 400))


def without_skip_edges(weights):
    pairwise = weights.pairwise.copy()
    pairwise[[SAME, SIMILAR]] = 0
    return weights._replace(pairwise=pairwise)


def reference_pii_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number):
        doubled = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (é😀19",
                "a@b.c",
                "0000",
                "4111 1111 ",
                "1111",
                "255.",
                "256",
                "0.",
                "+1",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert pattern_spans("".join(fragments)) == reference_pii_spans("".join(fragments))


def test_patterns_avoid_catastrophic_backtracking_on_long_runs():
    assert (
        pattern_spans(
            "a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 +1" + "(" * 500_000
        )
        == []
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    weights = crf.Weights(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)) / 2)
    for edges, max_error in (
        ([(0, 1), (1, 2), (1, 3), (3, 4)], 1e-6),
        ([(0, 1), (1, 2), (2, 3), (3, 4), (0, 4)], 0.01),
    ):
        edge_kinds = np.arange(len(edges)) % 2
        exact = np.zeros((5, 3))
        for labels in itertools.product(range(3), repeat=5):
            pairwise_score = sum(
                weights.pairwise[kind, labels[a], labels[b]]
                for kind, (a, b) in zip(edge_kinds, edges, strict=True)
            )
            exact[range(5), labels] += np.exp(
                weights.unary[range(5), labels].sum() + pairwise_score
            )
        beliefs, _ = crf.propagate_beliefs(
            crf.Graph(np.arange(5)[None], *np.array(edges).T, edge_kinds),
            weights,
            tolerance=1e-9,
        )
        assert crf.softmax(beliefs) == pytest.approx(
            exact / exact.sum(axis=1, keepdims=True), abs=max_error
        )


def test_skip_edges_link_similar_words_only_within_same_text():
    graph, _ = GraphBuilder().build(
        ["Morel saw Morel and the MORELS, not Tupa", "Morel"], [[], []]
    )
    assert sorted(zip(graph.earlier, graph.later, graph.kind, strict=True)) == [
        (0, 1, SPACED),
        (0, 2, SAME),
        (1, 2, SPACED),
        (2, 3, SPACED),
        (2, 5, SIMILAR),
        (3, 4, SPACED),
        (4, 5, SPACED),
        (6, 7, SPACED),
    ]


def test_every_word_is_a_node_regardless_of_case_or_script():
    text = "ask van der Berg, 王伟 𠮷田 مُحَمَّد or राहुल: 42 ❤️"
    _, nodes = GraphBuilder().build([text], [[]])
    words = [text[start:end] for start, end in zip(nodes.start, nodes.end, strict=True)]
    assert words == "ask van der Berg 王 伟 𠮷 田 مُحَمَّد or राहुल 42".split()


@pytest.mark.parametrize(
    ("text", "kind", "mentions"),
    [
        ("my name is john smith", "person", ["john smith"]),
        ("password: sunshine", "secret", ["sunshine"]),
        ("Dear Anna van der Berg,", "person", ["Anna van der Berg"]),
        ("She lives at 12 rue de la Paix.", "address", ["12 rue de la Paix"]),
        (
            "Dr. Morel is in. You can ask morel about it. You can ask tupar about it.",
            "person",
            ["Morel", "morel"],
        ),
        ("我叫王伟。我们又见到王伟了。", "person", ["王伟", "王伟"]),
        ("اسمي محمد علي.", "person", ["محمد علي"]),
        ("मेरा नाम राहुल शर्मा है।", "person", ["राहुल शर्मा"]),
    ],
)
def test_detects_mentions_without_capitals_or_digits(weights, text, kind, mentions):
    [spans] = Tagger(weights).tag([text])
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        (kind, mention) for mention in mentions
    ]


@pytest.mark.parametrize(
    "letters", ["[a-z ]+", "[\u4e00-\u9fff]+", "[\u0600-\u06ff ]+", "[\u0900-\u097f ]+"]
)
def test_recall_on_held_out_lowercase_and_uncased_mentions(weights, letters):
    examples = generate_synthetic_examples(NON_PII_TEXTS[400:] * 3, 300, seed=8)
    predictions = Tagger(weights).tag([example.text for example in examples])
    hits = [
        span in predicted_spans
        for (text, expected_spans), predicted_spans in zip(
            examples, predictions, strict=True
        )
        for span in expected_spans
        if re.fullmatch(letters, text[span.start : span.end])
    ]
    assert len(hits) > 100 and np.mean(hits) > 0.75


def test_held_out_precision_and_recall_with_skip_edge_ablation(weights):
    examples = generate_synthetic_examples(NON_PII_TEXTS[400:], 100, seed=7)
    expected = {
        (index, span)
        for index, example in enumerate(examples)
        for span in example.spans
    }

    def predict_spans(weights):
        predictions = Tagger(weights).tag([example.text for example in examples])
        return {
            (index, span)
            for index, spans in enumerate(predictions)
            for span in spans
            if span.kind in LABELS
        }

    predicted = predict_spans(weights)
    assert len(predicted & expected) / len(predicted) > 0.9
    assert len(predicted & expected) / len(expected) > 0.75
    assert (
        len(predict_spans(without_skip_edges(weights)) & expected) / len(expected) < 0.6
    )


def test_no_false_positives_on_non_pii_texts(weights):
    assert not any(Tagger(weights).tag(NON_PII_TEXTS[400:]))


def test_batch_tagging_matches_single_text_tagging(weights):
    texts = [
        example.text
        for example in generate_synthetic_examples(NON_PII_TEXTS[400:], 20, seed=3)
    ]
    tagger = Tagger(weights)
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


@pytest.mark.parametrize("window", [1, 7, 500])
def test_graph_and_beliefs_are_independent_of_window_and_bundle_size(
    weights, monkeypatch, window
):
    edge_cases = [
        "",
        "王伟王伟 王王 the the Anne-Marie",
        f"Dr. {'x' * 900}{' ' * 900}Morel, 10.0.0.1 a@b.example Morels",
    ]
    texts = [
        *edge_cases,
        *(
            example.text
            for example in generate_synthetic_examples(NON_PII_TEXTS[400:], 2, seed=5)
        ),
    ]
    builder = GraphBuilder()
    known_spans = list(map(pattern_spans, texts))
    graph, nodes = builder.build(texts, known_spans)
    beliefs, _ = crf.propagate_beliefs(graph, weights)

    monkeypatch.setattr(skip_chain, "WINDOW_CHARS", window)
    monkeypatch.setattr(crf, "BUNDLE_SIZE", window + 10)
    for expected, actual in zip(
        [*graph, *nodes],
        itertools.chain(*builder.build(texts, known_spans)),
        strict=True,
    ):
        assert np.array_equal(expected, actual)
    assert np.allclose(crf.propagate_beliefs(graph, weights)[0], beliefs, atol=1e-3)


def test_long_text_preserves_skip_edges_with_bounded_peak_memory(weights):
    text = f"Mr. Morel called. {' '.join(NON_PII_TEXTS * 20)} We saw Morel again."
    tagger = Tagger(weights)
    tracemalloc.start()
    [spans] = tagger.tag([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ("person", len(text) - 12, len(text) - 7) in spans
    assert len(text) > 10 * skip_chain.WINDOW_CHARS and peak_bytes < 40 * len(text)


def test_logs_when_beliefs_do_not_converge(weights, monkeypatch, caplog):
    text = "Mr. Morel called. We saw Morel again."
    tagger = Tagger(weights)
    tagger.tag([text])
    assert not caplog.records
    monkeypatch.setattr(crf, "MAX_SWEEPS", 1)
    tagger.tag([text])
    assert "had not settled" in caplog.text


def test_masks_name_far_from_its_first_mention(spark, weights):
    filler = " ".join(NON_PII_TEXTS[400:])
    text = f"😀 Mr. Morel called. {filler} We saw Morel again. We saw Tupar again. Mail 1.2.3.4@mail.example."
    expected = f"😀 Mr. [PERSON] called. {filler} We saw [PERSON] again. We saw Tupar again. Mail [EMAIL]."
    assert mask_pii(documents(spark, [(1, text)]), weights).first().text == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_documents(), (1, "😀 10.0.0.1")]
    empty_df = documents(spark, [])
    weights = train_on_corpus(empty_df, sample_texts=50)
    actual = detect_pii(documents(spark, rows), weights).collect()
    assert sorted_rows((row.doc_id,) for row in actual) == sorted_rows(
        row[:1] for row in rows
    )
    assert {row.doc_id: row.spans for row in actual if row.doc_id in (1, 9000)} == {
        1: [("ip", 2, 10)],
        9000: [],
    }
    assert detect_pii(empty_df, weights).isEmpty()
