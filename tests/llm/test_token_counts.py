import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer
from tokenizers.normalizers import Strip
from tokenizers.pre_tokenizers import ByteLevel

from platewatch.llm.token_counts import (
    ChunkedTokenCounter,
    count_tokens,
    get_tokenizer_path,
)
from tests.llm.corpus import sorted_rows, documents, edge_case_documents, random_text

TEXT_FRAGMENTS = [
    *"a1 \n'.é漢😀\t",
    " the",
    "'ll",
    "'s",
    "    ",
    "<|endoftext|>",
    "<|end",
    "e\u0301",
    "aaaaaaaa",
    "1234",
]


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def whole_count(text, name="byte_bpe_50k.json"):
    return len(tokenizer(name).encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=200, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(1, 60), st.integers(1, 20))
def test_chunked_count_matches_full_text_count(name, rng, chunk_chars, overlap_chars):
    text = "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, rng.randint(1, 8)), k=200))
    assert ChunkedTokenCounter(tokenizer(name), chunk_chars, overlap_chars).count(text)[
        0
    ] == whole_count(text, name)


def test_overlap_widens_only_when_chunks_share_no_token_boundary():
    counter = ChunkedTokenCounter(tokenizer(), 500, 80)
    text = random_text(random.Random(8), 1_000)
    n_tokens, n_chunks, n_widenings = counter.count(text)
    assert (n_tokens, n_widenings) == (whole_count(text), 0) and n_chunks > 5
    n_tokens, _, n_widenings = counter.count(text + "x" * 3_000 + text)
    assert n_tokens == whole_count(text + "x" * 3_000 + text) and n_widenings > 0


class SpyTokenizer:
    """Test spy for both the tokenizer and its model that records every encoded string in ``asked``."""

    def __init__(self):
        self.asked, self.model = [], self

    def __getattr__(self, name):
        return getattr(tokenizer(), name)

    def encode_batch_fast(self, texts, **kwargs):
        self.asked += texts
        return tokenizer().encode_batch_fast(texts, **kwargs)

    def tokenize(self, text):
        self.asked.append(text)
        return tokenizer().model.tokenize(text)


def test_word_token_counts_are_cached_across_texts():
    rng, spy = random.Random(9), SpyTokenizer()
    counter = ChunkedTokenCounter(spy, 5_000, 80)
    texts = [random_text(rng, 300) for _ in range(100)]
    assert [counter.count(text) for text in texts] == [
        (whole_count(text), 1, 0) for text in texts
    ]
    assert len(set(spy.asked)) == len(spy.asked)
    assert sum(map(len, spy.asked)) < sum(map(len, texts)) / 4


def test_words_are_evicted_and_reencoded_when_cache_exceeds_limit(monkeypatch):
    monkeypatch.setattr("platewatch.llm.token_counts.REMEMBERED_CHARS", 10)
    spy = SpyTokenizer()
    texts = ["one", "one", "one two three", "one"]
    counter = ChunkedTokenCounter(spy, 5_000, 80)
    assert [counter.count(text)[0] for text in texts] == list(map(whole_count, texts))
    assert spy.asked == ["one", "Ġtwo", "Ġthree", "one"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_short_text_counts_match_tokenizer_for_all_whitespace_characters(name):
    rng = random.Random(10)
    counter = ChunkedTokenCounter(tokenizer(name), 5_000, 80)
    whitespace_chars = [
        *filter(str.isspace, map(chr, range(0x3001))),
        *"\x00\u180e\u200b\ufeff",
    ]
    for char in whitespace_chars * 60:
        text = "".join(
            rng.choices(
                [char, " ", "\n", rng.choice(".,;:!?"), *rng.sample(TEXT_FRAGMENTS, 3)],
                k=rng.randrange(40),
            )
        )
        assert counter.count(text) == (whole_count(text, name), 1, 0)


@pytest.mark.parametrize(
    "alter",
    [
        lambda custom_tokenizer: setattr(custom_tokenizer, "normalizer", Strip()),
        lambda custom_tokenizer: setattr(
            custom_tokenizer, "pre_tokenizer", ByteLevel(add_prefix_space=True)
        ),
        lambda custom_tokenizer: custom_tokenizer.add_tokens(["one two"]),
        lambda custom_tokenizer: custom_tokenizer.add_tokens(["one.two"]),
        lambda custom_tokenizer: custom_tokenizer.add_tokens(["hre"]),
        lambda custom_tokenizer: custom_tokenizer.add_tokens(
            [AddedToken("<mask>", lstrip=True)]
        ),
        lambda custom_tokenizer: custom_tokenizer.add_tokens(
            [AddedToken("<mask>", rstrip=True)]
        ),
    ],
    ids=[
        "normalizer",
        "prefix space",
        "two words",
        "punctuation",
        "letters",
        "strips left",
        "strips right",
    ],
)
def test_short_text_counts_match_tokenizer_with_custom_settings(alter):
    alter(custom_tokenizer := Tokenizer.from_str(tokenizer().to_str()))
    counter = ChunkedTokenCounter(custom_tokenizer, 5_000, 80)
    for text in ("one two\nthree", "one   <mask>   two", "one.two three"):
        assert counter.count(text)[0] == len(
            custom_tokenizer.encode(text, add_special_tokens=False)
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    expected = [
        (doc_id, len((text or "").encode()), whole_count(text or ""))
        for doc_id, text, *_ in edge_case_documents()
    ]
    assert sorted_rows(
        count_tokens(documents(spark, edge_case_documents()), tokenizer_path),
        "doc_id",
        "n_bytes",
        "n_tokens",
    ) == sorted_rows(expected)
    assert count_tokens(documents(spark, []), tokenizer_path).isEmpty()
