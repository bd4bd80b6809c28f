"""Detects and masks personally identifiable information (PII) in a DataFrame of documents."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from platewatch.llm.documents import text_or_empty
from platewatch.llm.pii.crf import Weights
from platewatch.llm.pii.examples import generate_synthetic_examples
from platewatch.llm.pii.patterns import Span
from platewatch.llm.pii.tagger import Tagger, train
from platewatch.llm.scanning import Reader, scan_texts

SAMPLE_TEXTS = 400
SAMPLE_BYTES = 2_000


def train_on_corpus(
    docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_bytes: int = SAMPLE_BYTES
) -> Weights:
    """Train the CRF on synthetic mentions injected into up to ``sample_texts`` documents of at most ``sample_bytes`` each.

    If annotated texts are available, ``tagger.train`` gives a better model.
    """
    short_docs = docs.select("doc_id", text_or_empty().alias("text")).where(
        octet_length("text") <= sample_bytes
    )
    # Downsample by hash first; otherwise every task would return a full-size sample to the driver.
    row_hash = xxhash64("doc_id", "text")
    n_buckets = short_docs.count() // (2 * sample_texts) + 1
    sample = (
        short_docs.where(pmod(row_hash, lit(n_buckets)) == 0)
        .distinct()
        .orderBy(row_hash)
        .take(sample_texts)
    )
    return train(
        generate_synthetic_examples(
            list(dict.fromkeys(row.text for row in sample)), sample_texts
        )
    )


def detect_pii(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row. Each span has a ``kind``, a ``start`` and an ``end``.

    Offsets are in code points and ends are exclusive. Spans are ordered by ``tagger.KINDS`` and then by start; only
    spans from different patterns can overlap. A null text has no spans, and duplicate rows are preserved. Each text
    is processed as a single graph with all its skip edges regardless of length, using about 200 bytes per word.
    """
    output_field = "spans array<struct<kind string, start bigint, end bigint>>"
    return _tag_documents(docs, weights, output_field, lambda text, spans: spans)


def mask_pii(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each PII span replaced by its kind, e.g. ``[EMAIL]``. Null text becomes empty."""
    return _tag_documents(docs, weights, "text string", _mask_spans)


def _tag_documents(
    docs: DataFrame,
    weights: Weights,
    output_field: str,
    result: Callable[[str, list[Span]], object],
) -> DataFrame:
    # Safe to broadcast: feature hashing keeps the weights at a fixed size.
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(weights))
    return scan_texts(
        docs.select("doc_id", "text"),
        output_field,
        partial(_make_tagging_reader, broadcast_weights, result),
    )


def _make_tagging_reader(
    weights: Broadcast[tuple], result: Callable[[str, list[Span]], object]
) -> Reader:
    tagger = Tagger(Weights(*weights.value))

    def tag_batch(encoded_texts: list[bytes]) -> list[tuple]:
        texts = [text.decode(errors="replace") for text in encoded_texts]
        return [
            (result(text, spans),)
            for text, spans in zip(texts, tagger.tag(texts), strict=True)
        ]

    return tag_batch


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with its kind. Overlapping spans are merged and masked with the kind of the first."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
