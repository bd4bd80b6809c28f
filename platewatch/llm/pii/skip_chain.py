"""Builds the skip-chain graph for a list of texts.

Every word is a node, regardless of case or script; in scripts written without spaces, every letter is a node.
Punctuation and regex matches contribute only through the features of neighbouring nodes. Chain edges connect
consecutive nodes. Skip edges connect each node to the most recent identical or similar word in the same text, where
similar means equal when ignoring case, digits and a trailing "s".

Nodes are extracted in bounded windows and linked afterwards, so the graph does not depend on window boundaries.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from platewatch.llm.pii.crf import Edges, Graph
from platewatch.llm.pii.patterns import Span

SPACED, GLUED, SAME, SIMILAR, TOUCHING = EDGE_KINDS = range(5)
CHAIN_KINDS = (SPACED, GLUED, TOUCHING)
APART = -1
# Number of characters per window when extracting nodes and features.
WINDOW_CHARS = 2**18

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_UNCASED = 16
_UNSPACED = 32
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _UNCASED
# Unicode blocks for Thai and Lao, Burmese, Khmer, kana and Han characters.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3000, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)
# Feature context size, in tokens per side. Texts are separated by this many newlines, each of which is a token.
_REACH = 3
_BORDER = "\n" * _REACH
_LENGTH_CLASSES = np.array([2, 3, 4, 5, 8, 12, 16, 24])
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


class Nodes(NamedTuple):
    """Per-node arrays: the index of the node's text, and its start and end offsets within that text.

    ``joint`` is the kind of chain edge to the next node, or ``APART`` if there is none. Nodes with the same ``family``
    hash are similar, and identical if their ``word`` hash and character ``classes`` also match.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    joint: np.ndarray
    family: np.ndarray
    word: np.ndarray
    classes: np.ndarray


class _Tokens(NamedTuple):
    """Alphanumeric runs, single punctuation marks and single unspaced letters. ``word`` is a case-insensitive hash."""

    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    classes: np.ndarray
    first_class: np.ndarray


class GraphBuilder:
    """Builds skip-chain graphs using lookup tables of each character's class and lowercase form."""

    def __init__(self) -> None:
        self._classes, self._folded = _build_character_tables()

    def build(
        self, texts: Sequence[str], regex_spans: Sequence[Sequence[Span]]
    ) -> tuple[Graph, Nodes]:
        """Build one graph for all ``texts``, with no edges across texts. ``regex_spans`` holds each text's regex matches."""
        features, nodes = self.describe(texts, regex_spans, np.asarray)
        return Graph(features, *build_edges(nodes)), nodes

    def describe(
        self,
        texts: Sequence[str],
        regex_spans: Sequence[Sequence[Span]],
        transform: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, Nodes]:
        """Return the features after applying ``transform`` (one column per node), and the nodes of ``texts``."""
        text_offsets = _REACH + np.cumsum([0, *(len(text) + _REACH for text in texts)])
        joined = _BORDER.join(["", *texts, ""])
        spans = [
            (offset + start, offset + end)
            for offset, spans in zip(text_offsets, regex_spans, strict=False)
            for _, start, end in spans
        ]
        excluded_spans = np.array(spans, np.int64).reshape(-1, 2)
        window_starts = (
            low
            for low in range(0, len(joined), WINDOW_CHARS)
            if not low or self._starts_token(joined, low)
        )
        windows = (
            self._window(joined, low, text_offsets, excluded_spans)
            for low in window_starts
        )
        columns, *fields = map(
            np.hstack,
            zip(
                *((transform(features), *nodes) for features, nodes in windows),
                strict=True,
            ),
        )
        return columns, Nodes(*fields)

    def _starts_token(self, joined: str, low: int) -> bool:
        """Return whether any token starts in the window at ``low``.

        Used to skip windows inside a very long word or whitespace run, whose margins would span the entire run.
        """
        _, classes, _ = self._characters(joined[low - 1 : low + WINDOW_CHARS])
        return _starts(classes)[_REACH + 1 : -_REACH].any()

    def _window(
        self,
        joined: str,
        low: int,
        text_offsets: np.ndarray,
        excluded_spans: np.ndarray,
    ) -> tuple[np.ndarray, Nodes]:
        """Extract features and nodes for the words that start in the window at ``low``, outside ``excluded_spans``."""
        high = min(low + WINDOW_CHARS, len(joined))
        left = self._margin_end(joined, low, -1)
        right = self._margin_end(joined, high, 1)
        codes, classes, folded = self._characters(joined[left:right])
        tokens = _tokenize(classes, folded)
        shift = left - _REACH

        is_node = tokens.classes != _MARK
        for start, end in (
            excluded_spans[
                (excluded_spans[:, 0] < right) & (excluded_spans[:, 1] > left)
            ]
            - shift
        ):
            is_node[
                tokens.end.searchsorted(start, "right") : tokens.start.searchsorted(end)
            ] = False
        token_indices = np.flatnonzero(
            is_node & (tokens.start >= low - shift) & (tokens.start < high - shift)
        )
        start = tokens.start[token_indices]
        end = tokens.end[token_indices]
        word_hash = tokens.word[token_indices]
        stem_hash = _hash_stems(classes, folded, start, end)
        text_ids = text_offsets.searchsorted(start + shift, "right") - 1
        positions = np.array(
            [
                text_ids,
                start + shift - text_offsets[text_ids],
                end + shift - text_offsets[text_ids],
            ],
            np.int32,
        )
        chain_kind = _classify_chain_edges(tokens, token_indices, is_node, codes)
        similarity_key = np.where(stem_hash > 0, stem_hash, word_hash)
        return _extract_features(tokens, token_indices), Nodes(
            *positions,
            chain_kind,
            similarity_key,
            word_hash,
            tokens.classes[token_indices],
        )

    def _margin_end(self, joined: str, boundary: int, direction: int) -> int:
        """Return an offset far enough past a window's ``boundary`` that no context token is truncated."""
        width = 64
        while 0 < (end := boundary + direction * width) < len(joined):
            _, classes, _ = self._characters(
                joined[min(boundary, end) : max(boundary, end)]
            )
            if _starts(classes)[_REACH:-_REACH].sum() > _REACH:
                return end
            width *= 2
        return min(max(end, 0), len(joined))

    def _characters(self, chunk: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points, classes and lowercase forms of ``chunk``, padded with ``_BORDER`` on both sides."""
        codes = np.frombuffer(
            f"{_BORDER}{chunk}{_BORDER}".encode("utf-32-le"), np.uint32
        )
        return (
            codes,
            self._classes.take(codes, mode="clip"),
            self._folded.take(codes, mode="clip"),
        )


def build_edges(nodes: Nodes) -> Edges:
    """Return the chain and skip edges between ``nodes``, sorted by kind."""
    chain_sources = np.flatnonzero(nodes.joint != APART).astype(np.int32)
    chain_edges = Edges(chain_sources, chain_sources + 1, nodes.joint[chain_sources])
    earlier, later, kind = map(
        np.concatenate, zip(chain_edges, _build_skip_edges(nodes), strict=True)
    )
    # An immediately repeated word is neither part of a longer name nor independent evidence, so drop its edges.
    is_repeat = (later == earlier + 1) & np.isin(
        nodes.joint[earlier], (SPACED, TOUCHING)
    )
    is_repeat &= (nodes.word[later] == nodes.word[earlier]) & (kind != TOUCHING)
    valid_edges = np.flatnonzero(
        ~is_repeat & ~_closes_loop(earlier, later, kind, len(nodes.text))
    )
    by_kind = valid_edges[np.argsort(kind[valid_edges], kind="stable")]
    return Edges(earlier[by_kind], later[by_kind], kind[by_kind])


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build class and lowercase tables for the four Unicode planes with letters. Accents and vowel signs count as letters."""
    codes = np.arange(4 * 2**16, dtype=np.uint32)
    chars = codes.view("U1")
    is_upper = np.char.isupper(chars)
    is_space = np.char.isspace(chars) & (chars != "\n")
    is_letter = np.array(
        [unicodedata.category(chr(code))[0] in "LM" for code in range(len(codes))]
    )
    # Variation selectors follow emoji and are not part of a word.
    is_letter[0xFE00:0xFE10] = False
    conditions = [
        is_upper,
        np.char.islower(chars),
        is_letter,
        np.char.isdigit(chars),
        is_space,
    ]
    classes = np.select(
        conditions, [_UPPER, _LOWER, _UNCASED, _DIGIT, 0], _MARK
    ).astype(np.uint8)
    for start, end in _UNSPACED_BLOCKS:
        classes[start:end][is_letter[start:end]] = _UNSPACED
    folded = codes.copy()
    folded[is_upper] = [ord(char.lower()[0]) for char in chars[is_upper]]
    return classes, folded


def _starts(classes: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a token."""
    in_word = classes & _ALPHANUMERIC > 0
    return (classes > 0) & ~np.append(False, in_word[1:] & in_word[:-1])


def _tokenize(classes: np.ndarray, folded: np.ndarray) -> _Tokens:
    start = np.flatnonzero(_starts(classes))
    end = np.flatnonzero(_starts(classes[::-1])[::-1]) + 1
    word_hash = _hash_runs(folded * (classes > 0), start)
    return _Tokens(
        start, end, word_hash, np.bitwise_or.reduceat(classes, start), classes[start]
    )


def _hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each run of ``values``. The first run must start at 0; trailing zeros are ignored."""
    run_starts = np.repeat(starts.astype(np.int32), np.diff(starts, append=len(values)))
    offsets = (np.arange(len(values), dtype=np.int32) - run_starts) & (len(_POWERS) - 1)
    return np.add.reduceat(values * _POWERS.take(offsets), starts, dtype=np.uint32)


def _hash_stems(
    classes: np.ndarray, folded: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Hash each node's letters, ignoring a trailing "s". Numbers hash to zero."""
    lengths = end - start
    run_starts = lengths.cumsum() - lengths
    char_indices = np.arange(lengths.sum()) + np.repeat(start - run_starts, lengths)
    letters = folded[char_indices] * (classes[char_indices] != _DIGIT)
    letters[
        (run_starts + lengths - 1)[(folded[end - 1] == ord("s")) & (lengths > 3)]
    ] = 0
    return _hash_runs(letters, run_starts)


def _classify_chain_edges(
    tokens: _Tokens, places: np.ndarray, is_node: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Classify the separator between each node and the next.

    ``TOUCHING`` means no separator, ``SPACED`` only whitespace, and ``GLUED`` a single punctuation mark, as in a
    hyphenated name. Anything else is ``APART``.
    """
    ends = tokens.end[places]
    next_is_node = is_node[places + 1]
    is_punct_joined = (
        is_node[places + 2]
        & (tokens.start[places + 2] == ends + 1)
        & (codes[ends] != ord("\n"))
    )
    conditions = [
        next_is_node & (tokens.start[places + 1] == ends),
        next_is_node,
        is_punct_joined,
    ]
    return np.select(conditions, [TOUCHING, SPACED, GLUED], APART).astype(np.int8)


def _build_skip_edges(nodes: Nodes) -> Edges:
    group_key = nodes.text.astype(np.int64) << 32 | nodes.family
    order = np.argsort(group_key, kind="stable").astype(np.int32)
    is_same_group = np.diff(group_key[order]) == 0
    earlier = order[:-1][is_same_group]
    later = order[1:][is_same_group]
    is_identical = (nodes.word[earlier] == nodes.word[later]) & (
        nodes.classes[earlier] == nodes.classes[later]
    )
    return Edges(earlier, later, np.where(is_identical, SAME, SIMILAR).astype(np.int8))


def _closes_loop(
    earlier: np.ndarray, later: np.ndarray, kind: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return a mask of ``TOUCHING`` edges whose endpoints already have skip edges to an earlier ``TOUCHING`` pair.

    In such a short cycle, the mentions of a name would reinforce each other and outweigh the cue that introduced it.
    """
    is_skip = ~np.isin(kind, CHAIN_KINDS)
    touching_edges = np.flatnonzero(kind == TOUCHING)
    prev_mention = np.full(n_nodes, -1)
    prev_mention[later[is_skip]] = earlier[is_skip]
    first = prev_mention[earlier[touching_edges]]
    second = prev_mention[later[touching_edges]]
    closes_cycle = np.zeros(len(kind), bool)
    closes_cycle[touching_edges] = (second == first + 1) & np.isin(
        first, earlier[touching_edges]
    )
    return closes_cycle


def _extract_features(tokens: _Tokens, places: np.ndarray) -> np.ndarray:
    word = {offset: tokens.word[places + offset] for offset in range(-_REACH, _REACH)}
    shapes = tokens.classes.astype(np.uint16) << 8 | tokens.first_class
    shape = {offset: shapes[places + offset] for offset in range(-2, 3)}
    length_bucket = _LENGTH_CLASSES.searchsorted(
        tokens.end[places] - tokens.start[places], "right"
    ).astype(np.uint8)
    templates = [
        (shape[0],),
        (shape[0], length_bucket),
        (shape[-1], shape[0], shape[1]),
        *((neighbour,) for neighbour in word.values()),
        *((word[offset], shape[0]) for offset in (-3, -2, -1, 1)),
        (word[-2], word[-1]),
        (word[-3], word[-2]),
        (word[-1], word[1]),
        (word[1], word[2]),
        (word[-2], word[-1], shape[0]),
        (shape[-2], word[-1], shape[0]),
        (shape[0], word[1], shape[2]),
        (word[0] == word[-1], word[0] == word[1]),
    ]
    features = np.empty((len(templates), len(places)), np.int64)
    for template_id, parts in enumerate(templates):
        hashes = np.full(len(places), template_id << 32, np.uint64)
        for part in parts:
            hashes = (hashes ^ part) * _MIXER
        features[template_id] = (hashes ^ hashes >> np.uint64(40)).view(np.int64)
    return features
