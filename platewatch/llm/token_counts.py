"""Exact token counts for texts of any length, with tokenizer memory bounded by the chunk size.

Long texts are encoded in overlapping chunks, which are merged where both provably match the full-text tokenization:

1. A tokenizer splits text into pre-tokens from left to right with no lookbehind, and no token crosses their boundaries.
2. Starting from a true boundary, a chunk therefore has the correct pre-tokens, except where it is truncated: in its
   last pre-tokens, and in what may be the prefix of a special token.
3. If the next chunk shares one of those true boundaries, its pre-tokens from that point on are also correct.

The first chunk starts at a true boundary, which completes the induction. To validate assumption 1, a merge also
requires both chunks to produce the same tokens at the same offsets in the rest of their overlap.

A text that fits in one chunk needs no offsets. If every word ends at a boundary, the text's count is the sum of its
per-word counts, and the tokenizer is only called for words missing from the task's cache.
"""

import json
import os
import re
from bisect import bisect_left
from functools import partial
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewatch.llm.scanning import Reader, scan_texts

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# A task clears its per-word cache once the cached words reach this many characters in total.
REMEMBERED_CHARS = 2**22

# Truncating a text can change its last pre-token and, through a lookahead or a split contraction, the two before it.
_UNSTABLE_PRETOKENS = 3
_OUTPUT_SCHEMA = "n_bytes bigint, n_tokens bigint, n_chunks int, n_widenings int"
# Unicode whitespace, as used by the tokenizer. Python's whitespace class includes four extra control characters.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_DELIMITER = f"[{_WHITESPACE_CHARS}.,;:!?]"
_PLAIN_WORD = re.compile(" ?[A-Za-z]++")
# A word includes its leading whitespace. Plain words exclude trailing punctuation to improve the cache hit rate.
_WORD = re.compile(
    f"{_PLAIN_WORD.pattern}(?={_WORD_DELIMITER})|[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "\u0120"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the chunking metrics ``n_chunks`` and ``n_widenings`` per row.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, needed only on the driver. No tokens are added, and truncation
    and padding are disabled; special tokens in the text count as one each. Duplicate rows are preserved.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        json.dumps(definition)
    )
    reader_factory = partial(
        _create_token_count_reader, broadcast_definition, chunk_chars, overlap_chars
    )
    return scan_texts(docs.select("doc_id", "text"), _OUTPUT_SCHEMA, reader_factory)


class _Chunk:
    """The tokens of ``text[start:end]`` as (text offset, ID), and the token index at each pre-token boundary."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        offsets = [start + offset for offset, _ in encoding.offsets]
        word_ids = encoding.word_ids
        self.tokens = list(zip(offsets, encoding.ids, strict=True))
        self.edges = {
            offsets[i]: i
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1]
        }


def _tokenizes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check that a word's tokens never depend on its neighbours and that a plain word is a single pre-token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.content.isalpha()
            or re.search(_WORD_DELIMITER, token.content)
            for token in added_tokens
        )
    )


class _WordTokenCountCache(dict[str, int]):
    """Cache of per-word token counts, computed on first access."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._chars = 0

    def __missing__(self, word: str) -> int:
        if self._chars + len(word) > REMEMBERED_CHARS:
            self.clear()
            self._chars = 0
        if _PLAIN_WORD.fullmatch(word):
            # Skip pre-tokenization: it costs more than the merges, and here it would only re-encode the space.
            count = len(self._model.tokenize(word.replace(" ", _BYTE_LEVEL_SPACE)))
        else:
            count = _count_tokens_unchunked(self._tokenizer, word)
        self[word] = count
        self._chars += len(word)
        return count


def _count_tokens_unchunked(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])


class ChunkedTokenCounter:
    """Reusable token counter that encodes long texts in overlapping chunks."""

    def __init__(
        self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
    ) -> None:
        self._tokenizer = tokenizer
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self._word_counts = (
            _WordTokenCountCache(tokenizer)
            if _tokenizes_words_independently(tokenizer)
            else None
        )
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        self._longest_special = max(
            (len(token.content) for token in special_tokens), default=0
        )

    def count(self, text: str) -> tuple[int, int, int]:
        """Return the token count, the chunk count and the number of times an overlap had to be doubled.

        A chunk exceeds its configured size only as far as a single pre-token, such as a very long word, requires.
        """
        if len(text) <= self._chunk_chars + self._overlap_chars:
            # A single chunk needs no merging, so skip the expensive offset computation.
            if self._word_counts is None:
                return _count_tokens_unchunked(self._tokenizer, text), 1, 0
            return sum(map(self._word_counts.__getitem__, _WORD.findall(text))), 1, 0

        encode = partial(_Chunk, self._tokenizer, text)
        split_at = self._chunk_chars
        overlap = self._overlap_chars
        left = encode(0, split_at + overlap)
        n_tokens, n_chunks, n_widenings = 0, 1, 0
        while left.end < len(text):
            next_split_at = left.end + self._chunk_chars
            right = encode(split_at, next_split_at + self._overlap_chars)
            if (boundary := self._common_edge(left, right)) is None:
                overlap = 2 * overlap
                n_widenings = n_widenings + 1
                left = encode(left.start, split_at + overlap)
            else:
                n_tokens += left.edges[boundary] - right.edges[boundary]
                left = right
                split_at = next_split_at
                overlap = self._overlap_chars
                n_chunks = n_chunks + 1
        return n_tokens + len(left.tokens), n_chunks, n_widenings

    def _common_edge(self, left: _Chunk, right: _Chunk) -> int | None:
        """Return the first true boundary of ``left`` shared by ``right``, if their tokens match from there on."""
        boundaries = list(left.edges)
        n_stable = max(
            bisect_left(boundaries, left.end - self._longest_special)
            - _UNSTABLE_PRETOKENS,
            0,
        )
        common = [
            pos
            for pos in boundaries[bisect_left(boundaries, right.start) : n_stable]
            if pos in right.edges
        ]
        if len(common) < 2:
            return None
        first, last = common[0], common[-1]
        overlap_tokens = [
            chunk.tokens[chunk.edges[first] : chunk.edges[last]]
            for chunk in (left, right)
        ]
        return first if overlap_tokens[0] == overlap_tokens[1] else None


def _create_token_count_reader(
    definition: Broadcast[str], chunk_chars: int, overlap_chars: int
) -> Reader:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    counter = ChunkedTokenCounter(
        Tokenizer.from_str(definition.value), chunk_chars, overlap_chars
    )
    return lambda texts: [
        (len(text), *counter.count(text.decode(errors="replace"))) for text in texts
    ]
