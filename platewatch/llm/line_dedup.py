"""Removes exact and near-duplicate lines across a corpus, using native Spark functions only.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH band are verified by
exact Jaccard similarity, and only the first occurrence in each connected component is retained.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_size,
    array_union,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    ltrim,
    map_from_entries,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from platewatch.llm.documents import (
    ASCII_WHITESPACE,
    bind,
    document_key,
    deduplicate_and_join,
    text_or_empty,
)
from platewatch.llm.linking import PairPrefilter, linked_components, find_shared_buckets
from platewatch.llm.union_find import find_roots
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import lookup, union_all
from platewatch.session import settings

# Fixed-width UTF-32 allows slicing a shingle in constant time; on a string, Spark would scan from the line's start.
_ENCODING, _CHAR_BYTES = "UTF-32", 4
# Number of shingles batched into one update of a line's running minima.
_SHINGLES_PER_ROW = 16
# Expected number of a line's shingle hashes, per permutation, below the cutoff used in the first MinHash pass.
_EXPECTED_HASHES_BELOW_CUTOFF = 10
_MAX_HASH = 2**63 - 1
# Size in 64-bit words of a line's parity bitmap, and of the XOR-folded copy that is compared first.
_PARITY_WORDS, _FOLDED_WORDS = 64, 16
# The JVM does not JIT-compile methods over 8,000 bytes, and a join fused with the bitmap comparison exceeds that.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8_000}


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings for detecting near-duplicate lines.

    Two lines are duplicates if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at
    least ``threshold``. A line no longer than one shingle only matches exactly. With the defaults, two lines become
    a candidate pair with probability 99.5% at the threshold and 99.998% at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with the given similarity share a band."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each document.

    Texts are split on line feeds. The occurrence with the lowest ``doc_id`` (nulls last) and line number is retained.
    Blank lines are always retained and are not counted, and a null text stays null. Rows with the same id and text are
    treated as one document. Texts and lines are never truncated, and memory use is proportional to their length.
    """
    return _rewrite_documents(docs, similarity).select(
        "row.doc_id", "row.text", "n_lines", "n_removed"
    )


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``docs`` with the texts from ``deduplicate_lines``, dropping documents that lose all their lines."""
    all_lines_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_lines"))
    return (
        _rewrite_documents(docs, similarity).where(~all_lines_removed).select("row.*")
    )


def _rewrite_documents(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    joined = deduplicate_and_join(docs, _find_retained_lines(docs, similarity), "left")
    blank_line_nos = transform(
        "lines", lambda line, line_no: when(_is_blank(line), line_no)
    )
    split_docs = joined.withColumn("lines", split("row.text", "\n")).select(
        "row",
        "lines",
        array_compact(blank_line_nos).alias("blank"),
        coalesce("survivors", array()).alias("survivors"),
    )
    retained_lines = transform(
        sort_array(concat("blank", "survivors")), lambda line_no: col("lines")[line_no]
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0)).cast("bigint")
    return split_docs.select(
        col("row").withField("text", array_join(retained_lines, "\n")).alias("row"),
        n_lines.alias("n_lines"),
        (n_lines - array_size("survivors")).alias("n_removed"),
    )


def _find_retained_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per ``document``, the numbers of the lines that are the first occurrence in their component."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with Workspace(docs.sparkSession, "lines") as scratch:
        lines = _compute_minhash_buckets(texts, similarity, scratch)
        shared_buckets = find_shared_buckets(
            lines.select(explode("buckets").alias("bucket"), "node"), scratch
        )
        colliding_lines = lines.join(
            shared_buckets.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        candidates = scratch.keep(_with_line_text(colliding_lines, texts))
        prefilter = PairPrefilter(
            partial(_build_parity_bitmaps, candidates, similarity),
            partial(_passes_bitmap_filter, similarity),
        )
        verify, rebucket = (
            partial(func, candidates, similarity)
            for func in (_verify_pairs, _select_prefix_shingles)
        )
        with settings(docs.sparkSession, _CODEGEN_CONF):
            forest = linked_components(
                shared_buckets, verify, scratch, prefilter, rebucket
            )
        retained = _select_first_occurrences(
            lines, find_roots(candidates.select("node", "place"), forest)
        )
        return Workspace(docs.sparkSession, "surviving-lines").keep(retained)


def _select_first_occurrences(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``document``'s ``survivors``: distinct non-candidate lines, plus the first candidate per ``root``."""
    first_per_root = candidates.groupBy("root").agg(F.min("place").alias("place"))
    # Each of the three inputs toggles a line's bit, so it stays set for lines that appear in one or in all three.
    positions = union_all(
        df.select("place.*") for df in (lines, candidates, first_per_root)
    ).repartition("document")
    bits = expr("bit_xor(shiftleft(1L, line_no)) AS bits")
    blocks = positions.groupBy("document", expr("line_no - line_no % 64 AS base")).agg(
        bits
    )
    offsets = sequence(lit(0), length(F.bin("bits")) - 1)
    line_nos = transform(
        F.filter(offsets, lambda i: getbit("bits", i) == 1), lambda i: col("base") + i
    )
    return blocks.groupBy("document").agg(
        flatten(collect_list(line_nos)).alias("survivors")
    )


def _is_blank(line: Column) -> Column:
    # Check the first character before trimming: it rules out nearly every line, and trimming makes a copy.
    return (line < "!") & (ltrim(line, lit(ASCII_WHITESPACE)) == "")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Deduplicate non-blank lines by a 128-bit hash, with the position of the first occurrence in ``place``."""

    def with_position(line: Column, line_no: Column) -> Column:
        return struct(
            struct("document", line_no.alias("line_no")).alias("place"),
            line.alias("line"),
        )

    # Pass the key through the generator. Selected next to it, the whole text could be rehashed for every line.
    lines = texts.select(inline(transform(split("text", "\n"), with_position)))
    digest = (xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low"))
    occurrences = lines.where(~_is_blank(col("line"))).groupBy(*digest)
    return occurrences.agg(F.first("line").alias("line"), F.min("place").alias("place"))


def _compute_minhash_buckets(
    texts: DataFrame, similarity: LineSimilarity, scratch: Workspace
) -> DataFrame:
    """Return each distinct line as a ``node`` with its ``place`` and the LSH ``buckets`` of its exact MinHash.

    Starting the minima from a low cutoff is faster because the CPU can predict nearly every branch. The few lines
    with a minimum above the cutoff, mostly repetitive ones, are recomputed without it.
    """
    bucketed = _with_lsh_buckets(
        _distinct_lines(texts), ["high", "low"], similarity, from_ceiling=True
    )
    # Sort first so that a retried task assigns the same node ids.
    ordered = bucketed.sortWithinPartitions("high", "low")
    lines = scratch.keep(
        ordered.select(
            monotonically_increasing_id().alias("node"), "place", "buckets", "is_exact"
        )
    )
    inexact = lines.where(~col("is_exact"))
    if not inexact.isEmpty():
        recomputed = _with_lsh_buckets(
            _with_line_text(inexact, texts), ["node"], similarity, from_ceiling=False
        )
        lines = lines.where("is_exact").unionByName(scratch.keep(recomputed))
    return lines.drop("is_exact")


def _with_lsh_buckets(
    lines: DataFrame, keys: list[str], similarity: LineSimilarity, from_ceiling: bool
) -> DataFrame:
    """Replace each line with its ``buckets``, one per band. Lines are already grouped by ``keys``, so no shuffle runs.

    Each row of a band uses a different bit rotation of the shingle hash, and each band flips different leading bits.
    Every combination acts as a random permutation and costs one XOR per shingle. A line ``is_exact`` if it has a
    hash below the cutoff in every permutation.
    """
    width = similarity.shingle_chars * _CHAR_BYTES
    chars = col("chars")
    passthrough_cols = (*keys, "doc_id", "text_hash", "line_no", "ceiling")
    encoded = lines.select(
        "*",
        "place.document.*",
        "place.line_no",
        encode("line", _ENCODING).alias("chars"),
    )
    cutoff = (
        _hash_cutoff(_last_shingle_start(chars, width) / _CHAR_BYTES)
        if from_ceiling
        else lit(_MAX_HASH)
    )
    starts = sequence(
        lit(1), _last_shingle_start(chars, width), lit(_CHAR_BYTES * _SHINGLES_PER_ROW)
    )
    batches = encoded.withColumn("ceiling", cutoff).select(
        *passthrough_cols, "chars", explode(starts).alias("start")
    )

    def hash_shingle(index: int) -> Column:
        start = least(
            col("start") + index * _CHAR_BYTES, _last_shingle_start(chars, width)
        )
        return _shingle_hash(chars, start, width).alias(f"shingle_{index}")

    # Inline the rotations: as separate columns they would exceed the argument limit of the JVM's optimizing compiler.
    def rotate_left_sql(index: int, row: int) -> str:
        shift = 64 * row // similarity.band_rows
        return f"((shingle_{index} << {shift}) | (shingle_{index} >>> {64 - shift}))"

    def min_hash(band: int, row: int) -> Column:
        xor_mask = 2**64 * band // similarity.bands - 2**63
        values = ", ".join(
            f"{rotate_left_sql(index, row)} ^ {xor_mask}L" for index in indices
        )
        return expr(f"min(least(ceiling, {values})) AS minimum_{band}_{row}")

    indices = range(_SHINGLES_PER_ROW)
    bands = range(similarity.bands)
    rows = range(similarity.band_rows)
    position = struct(
        document_key(F.first("doc_id"), F.first("text_hash")),
        F.first("line_no").alias("line_no"),
    )
    hashed = batches.select(*passthrough_cols, *map(hash_shingle, indices))
    min_hashes = (min_hash(band, row) for band in bands for row in rows)
    signatures = hashed.groupBy(*keys).agg(
        position.alias("place"), F.first("ceiling").alias("ceiling"), *min_hashes
    )
    buckets = [
        xxhash64(lit(band), *(f"minimum_{band}_{row}" for row in rows))
        for band in bands
    ]
    largest_min_hash = array_max(
        array([f"minimum_{band}_{row}" for band in bands for row in rows])
    )
    is_exact = largest_min_hash < col("ceiling")
    return signatures.select(
        *keys, "place", array(buckets).alias("buckets"), is_exact.alias("is_exact")
    )


def _hash_cutoff(n_shingles: Column) -> Column:
    """Return the value below which ``_EXPECTED_HASHES_BELOW_CUTOFF`` of ``n_shingles`` distinct hashes are expected."""
    cutoff = ((_EXPECTED_HASHES_BELOW_CUTOFF / n_shingles - 0.5) * 2.0**64).cast(
        "bigint"
    )
    return coalesce(
        when(n_shingles > _EXPECTED_HASHES_BELOW_CUTOFF, cutoff), lit(_MAX_HASH)
    )


def _last_shingle_start(chars: Column, width: int) -> Column:
    return greatest(length(chars) - (width - 1), lit(1))


def _shingle_hash(chars: Column, start: Column, width: int) -> Column:
    return xxhash64(substring(chars, start, width))


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each ``node``'s ``line`` text by its ``place``."""
    requests = collect_list(struct("node", "place")).alias("requests")
    requests_by_doc = lines.groupBy(col("place.document").alias("document")).agg(
        requests
    )
    joined = texts.join(requests_by_doc.hint("shuffle_hash"), "document")

    def attach_lines(doc_lines: Column) -> Column:
        return transform(
            "requests",
            lambda request: request.withField(
                "line", doc_lines[request["place"]["line_no"]]
            ),
        )

    return joined.select(
        inline(bind(split("text", "\n"), attach_lines))
    ).dropDuplicates(["node"])


def _shingle_hashes(line_col: str, similarity: LineSimilarity) -> Column:
    """Return the 64-bit hashes of all shingles in a line."""
    width = similarity.shingle_chars * _CHAR_BYTES

    def hash_shingles(chars: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(chars, width), lit(_CHAR_BYTES))
        return transform(starts, lambda start: _shingle_hash(chars, start, width))

    return bind(encode(line_col, _ENCODING), hash_shingles)


def _build_parity_bitmaps(
    lines: DataFrame, similarity: LineSimilarity, nodes: DataFrame
) -> DataFrame:
    """Return each node's distinct shingle count and a parity bitmap in which each shingle toggles one bit."""
    # Repartition by node first so that each line is shuffled once rather than once per bitmap word.
    partitioned = lines.join(nodes, "node").repartition("node")
    shingles = partitioned.select(
        "node", explode(array_distinct(_shingle_hashes("line", similarity)))
    )
    words = shingles.groupBy(
        "node", shiftright("col", 6).bitwiseAND(_PARITY_WORDS - 1).alias("word")
    ).agg(
        expr("bit_xor(shiftleft(1L, int(col & 63))) AS bits"),
        F.count("*").alias("size"),
    )
    bits_by_word = map_from_entries(collect_list(struct("word", "bits")))
    word_indices = sequence(lit(0), lit(_PARITY_WORDS - 1))
    bitmap = bind(
        bits_by_word,
        lambda bits: transform(word_indices, lambda i: coalesce(bits[i], lit(0))),
    )
    bitmaps = words.groupBy("node").agg(
        F.sum("size").alias("size"), bitmap.alias("bitmap")
    )
    fold_groups = (
        range(start, _PARITY_WORDS, _FOLDED_WORDS) for start in range(_FOLDED_WORDS)
    )
    folded = [expr(" ^ ".join(f"bitmap[{i}]" for i in group)) for group in fold_groups]
    return bitmaps.select(
        "node", struct("size", array(folded).alias("folded"), "bitmap").alias("sketch")
    )


def _passes_bitmap_filter(
    similarity: LineSimilarity, first: Column, second: Column
) -> Column:
    """Check whether two parity bitmaps are close enough for their lines to reach the threshold.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the number of differing shingles.
    """

    def hamming_distance(field: str, n_words: int) -> Column:
        left, right = first[field], second[field]
        return sum(
            bit_count(get(left, word).bitwiseXOR(get(right, word)))
            for word in range(n_words)
        )

    max_distance = _fraction_upper_bound(
        first["size"] + second["size"],
        (1 - similarity.threshold) / (1 + similarity.threshold),
    )
    return (hamming_distance("folded", _FOLDED_WORDS) <= max_distance) & (
        hamming_distance("bitmap", _PARITY_WORDS) <= max_distance
    )


def _select_prefix_shingles(
    lines: DataFrame, similarity: LineSimilarity, nodes: DataFrame
) -> DataFrame:
    """Rebucket lines by prefix filtering: with shingles sorted rarest first, similar sets share a prefix shingle.

    In the smaller set that shingle falls within an even shorter prefix, flagged by ``leads``. Shingles from a shared
    template are frequent, so they sort last.
    """
    shingles = lines.join(nodes, "node").select(
        "node", explode(array_distinct(_shingle_hashes("line", similarity)))
    )
    with_counts = lookup(shingles, shingles.groupBy("col").count(), ["col"], "inner")
    line_window = Window.partitionBy("node")
    window_cols = {
        "rarer": row_number().over(line_window.orderBy("count", "col")) - 1,
        "size": F.count("*").over(line_window),
    }
    rank = col("rarer")
    size = col("size")
    max_distance = 1 - similarity.threshold
    in_short_prefix = rank <= _fraction_upper_bound(
        size, max_distance / (1 + similarity.threshold)
    )
    prefixes = with_counts.withColumns(window_cols).where(
        (rank <= _fraction_upper_bound(size, max_distance)) & (col("count") > 1)
    )
    return prefixes.select(
        col("col").alias("bucket"), "node", in_short_prefix.alias("leads")
    )


def _fraction_upper_bound(count: Column, fraction: float) -> Column:
    """Return ``count * fraction`` with a small tolerance so that floating-point error cannot make it too low."""
    return count * (fraction + 1e-9)


def _verify_pairs(
    lines: DataFrame, similarity: LineSimilarity, pairs: DataFrame
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity reaches the threshold."""
    texts = lines.select("node", "line")
    # Repartition explicitly: pairs are small but expensive to verify, so Spark would assign them too few tasks.
    partitioned = pairs.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "pivot", "node"
    )
    paired = partitioned.join(texts.toDF("pivot", "pivot_line"), "pivot").join(
        texts, "node"
    )
    # Use a generator so that each line is shingled once and the set operations are compiled for unboxed values.
    pair_hashes = struct(
        _shingle_hashes("line", similarity).alias("own"),
        _shingle_hashes("pivot_line", similarity).alias("other"),
    )
    shingled = paired.select(*pairs.columns, inline_outer(array(pair_hashes)))
    jaccard = F.size(array_intersect("own", "other")) / F.size(
        array_union("own", "other")
    )
    return shingled.where(jaccard >= similarity.threshold).select(pairs.columns)
