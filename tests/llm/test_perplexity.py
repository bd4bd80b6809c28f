import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from platewatch.llm.kneser_ney import KneserNey
from platewatch.llm.perplexity import (
    PerplexityConfig,
    classify_quality,
    perplexities,
    remove_low_quality,
    split_trusted,
    select_trusted_texts,
)
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_documents,
    random_text,
    table,
)

ORDER = 3
RNG = random.Random(3)
TRAINING_ROWS = [
    (n, random_text(RNG, 12) + RNG.choice("é.!"), RNG.choice(["en", "de", None]))
    for n in range(45)
]


def extract_ngrams(text):
    padded = b"\xff" * (ORDER - 1) + (text or "").encode()
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


class ReferenceModel:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in range(ORDER, 0, -1):
            count_of_counts = Counter(counts.values())
            for count in (1, 2, 3):
                scale = count_of_counts[1] / max(
                    count_of_counts[1] + 2 * count_of_counts[2], 1
                )
                estimate = (
                    count
                    - (count + 1)
                    * scale
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    if count_of_counts[count]
                    else 0
                )
                self.discounts[order, count] = (
                    estimate if 0 < estimate < count else count / 2
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram), min(count, 3)]
            for symbol, count in next_counts.items()
        }
        return (
            next_counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(extract_ngrams(text))
        neg_log_likelihood = -sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(neg_log_likelihood / ngram_counts.total())


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey.train(documents(spark, TRAINING_ROWS), ORDER)


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [b"ba", b"Qa", b"QQ", b"\xff\xff"]
    ngrams = [
        ("en", int.from_bytes(context) << 8 | symbol)
        for context in contexts
        for symbol in range(256)
    ]
    sums = Counter()
    for row in model.probabilities(
        table(spark, ngrams, lang=pa.string(), gram=pa.int64())
    ).collect():
        sums[row.gram >> 8] += row.probability
    assert list(sums.values()) == pytest.approx([1] * len(contexts))


def test_perplexities_match_reference_model_via_cache_and_joins(spark, model):
    rows = [
        *edge_case_documents(),
        *TRAINING_ROWS[:6],
        (1, "bade 42!", "de"),
        (2, "bade", "unheard of"),
    ]
    reference_models = {
        lang: ReferenceModel(row[1] for row in TRAINING_ROWS if row[2] == lang)
        for _, _, lang, *_ in rows
    }
    docs_df = documents(spark, rows).selectExpr("text AS original", "lang", "text")
    scored = perplexities(docs_df, model, hot_grams=150).collect()
    assert len(scored) == len(rows)
    for text, lang, perplexity in scored:
        assert perplexity == (
            pytest.approx(reference_models[lang].perplexity(text), rel=1e-5)
            if text
            else None
        )


def test_per_language_threshold_keeps_held_out_text_and_rejects_junk(spark):
    rng = random.Random(4)
    generators = {
        "en": lambda: random_text(rng, 60),
        "numbers": lambda: " ".join(str(rng.randrange(999)) for _ in range(70)),
    }
    trusted_rows = [
        (n, generate(), lang)
        for lang, generate in generators.items()
        for n in range(100)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    junk = [
        random_text(rng, 60).upper(),
        random_text(rng, 60).replace(" ", "### "),
        generators["numbers"](),
    ]
    rows = [
        (1, generate(), lang)
        for lang, generate in generators.items()
        for _ in range(30)
    ]
    rows += [(2, text, "en") for text in [*junk, "", None]] + [
        (3, junk[0], None),
        (None, generators["en"](), "en"),
    ]

    classified = classify_quality(
        documents(spark, rows),
        documents(spark, trusted_rows),
        PerplexityConfig(order=ORDER),
    ).collect()
    assert sorted_rows((row.doc_id, row.kept) for row in classified) == sorted_rows(
        (row[0], row[0] != 2) for row in rows
    )
    thresholds = {row.lang: row.threshold for row in classified}
    assert thresholds[None] is None and thresholds["numbers"] > 1.5 * thresholds["en"]


def test_text_exactly_at_threshold_is_kept(spark, monkeypatch):
    def parse_text_as_perplexity(texts_df, _):
        return texts_df.withColumn("perplexity", col("text").cast("double")).drop(
            "text"
        )

    monkeypatch.setattr(KneserNey, "train", lambda *_: None)
    monkeypatch.setattr(
        "platewatch.llm.perplexity.perplexities", parse_text_as_perplexity
    )
    docs_df = documents(
        spark,
        enumerate(map(str, [math.nextafter(1.5, 0), 1.5, math.nextafter(1.5, 2)])),
    )
    filtered_df = remove_low_quality(
        docs_df, documents(spark, enumerate(["1", "1.0"])), PerplexityConfig(slack=1.5)
    )
    assert sorted_rows(filtered_df, "doc_id") == [(0,), (1,)]


@pytest.fixture(scope="module")
def by_draw(spark):
    """Return two lists: the texts that hash to the training split and those that hash to the held-out split."""
    rng = random.Random(5)
    texts_df = documents(spark, [(n, random_text(rng, 200)) for n in range(40)])
    rows = sorted_rows(
        texts_df.select("text", pmod(xxhash64("text"), lit(5)) == 0).collect()
    )
    return [
        [text for text, is_held_out in rows if is_held_out == split]
        for split in (False, True)
    ]


def test_language_with_few_trusted_texts_gets_threshold_regardless_of_hash_split(
    spark, by_draw
):
    train_texts, held_out_texts = by_draw
    texts_by_lang = {
        "fr": train_texts[:6],
        None: train_texts[:2],
        "de": held_out_texts[:3],
    }
    trusted_rows = [
        (0, text, lang) for lang, texts in texts_by_lang.items() for text in texts
    ]
    # The uppercase text is synthetic, deliberately corrupted for this test.
    rows = [
        (n, text, lang)
        for lang in texts_by_lang
        for n, text in enumerate([train_texts[-1], train_texts[-1].upper()])
    ]
    classified_df = classify_quality(
        documents(spark, rows),
        documents(spark, trusted_rows),
        PerplexityConfig(order=ORDER),
    )
    assert sorted_rows(classified_df, "doc_id", "lang", "kept") == sorted_rows(
        (n, lang, n == 0) for n, _, lang in rows
    )


def test_text_is_reassigned_with_its_duplicates_only_to_fill_an_empty_split(
    spark, by_draw
):
    train_texts, held_out_texts = by_draw
    texts_by_lang = {
        "mixed": train_texts[:3] + held_out_texts[:2],
        "copies": train_texts[:2] * 2,
        "only": [held_out_texts[0], held_out_texts[0], "", None],
    }
    trusted_df = documents(
        spark,
        [(0, text, lang) for lang, texts in texts_by_lang.items() for text in texts],
    )
    train_rows, held_out_rows = (
        sorted_rows(split_df, "lang", "text")
        for split_df in split_trusted(trusted_df, 5)
    )
    assert Counter(lang for lang, _ in train_rows) == {
        "mixed": 3,
        "copies": 2,
        "only": 2,
    }
    assert Counter(lang for lang, _ in held_out_rows) == {"mixed": 2, "copies": 2}
    assert not set(train_rows) & set(held_out_rows)


def test_selects_high_quality_non_toxic_texts_below_and_above_max_trusted(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(200)])
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    label_rows += [(n, 1, 0) for n in range(100, 200)]
    labels_df = table(
        spark, label_rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    assert sorted(
        int(row.text) for row in select_trusted_texts(docs_df, labels_df).collect()
    ) == [0, 1, *range(100, 200)]
    shuffled_df = select_trusted_texts(docs_df, labels_df, max_trusted=30)
    assert sorted(int(row.text) for row in shuffled_df.collect()) == [
        0,
        1,
        *range(100, 200),
    ]
