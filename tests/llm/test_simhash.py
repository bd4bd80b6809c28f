import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from platewatch.llm import golay
from platewatch.llm.simhash import cluster_fingerprints, near_duplicates
from platewatch.llm.union_find import find_roots, union
from platewatch.llm.workspace import Workspace
from tests.llm.corpus import (
    sorted_rows,
    connected_components,
    documents,
    edge_case_documents,
    random_text,
    table,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def test_words_within_hamming_distance_two_share_a_golay_codeword():
    words = np.random.default_rng(12).integers(2**golay.WORD_BITS, size=200)
    indices = golay.find_neighbor_indices(words)
    assert set((indices >= 0).sum(axis=1)) == {1, 6}
    for error_mask in {1 << i | 1 << j for i in range(23) for j in range(23)}:
        flipped_indices = golay.find_neighbor_indices(words ^ error_mask)
        assert (
            (
                (indices[:, :, None] == flipped_indices[:, None, :])
                & (indices[:, :, None] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


def test_union_find_resolves_chain_and_star_to_one_root_each(spark):
    edges = [(n, n + 1) for n in range(99)] + [(500, n) for n in range(400, 600)]
    with Workspace(spark, "test") as workspace:
        forest_df = union(
            None, table(spark, edges, left=pa.int64(), right=pa.int64()), workspace
        )
        roots = dict(find_roots(spark.range(700).toDF("node"), forest_df).collect())
    assert (
        len({roots[n] for n in range(100)})
        == len({roots[n] for n in range(400, 600)})
        == 1
    )
    assert len(set(roots.values())) == 402


def test_forest_has_at_most_one_row_per_node(spark):
    edges = [
        (start + offset, start + offset + 1)
        for start in range(0, 150, 3)
        for offset in (0, 1)
    ]
    with Workspace(spark, "test") as workspace:
        assert union(
            None, table(spark, edges, left=pa.int64(), right=pa.int64()), workspace
        ).count() == len(edges)


@pytest.mark.parametrize("distance", [2, 5])
def test_fingerprint_clusters_match_all_pairs_connected_components(spark, distance):
    rng = random.Random(distance)
    nodes = set()
    for cluster_size in [300] + [2] * 150:
        center, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 16)
        bit_flips = (
            rng.sample(noisy_bits, rng.randint(0, 4)) for _ in range(cluster_size)
        )
        nodes |= {
            (center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }

    fingerprints_df = table(spark, [(node,) for node in nodes], node=pa.int64())
    with Workspace(spark, "test") as workspace:
        roots = dict(
            find_roots(
                fingerprints_df,
                cluster_fingerprints(fingerprints_df, distance, workspace),
            ).collect()
        )
    clusters = {
        frozenset(node for node in nodes if roots[node] == root)
        for root in set(roots.values())
    }
    assert clusters == set(
        connected_components(nodes, within_hamming_distance(distance)).values()
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(13)
    originals = [random_text(rng, n_words) for n_words in (1, 2, 3, 4, 400, 400)]
    rows = [
        (
            n,
            rng.choice([str, str.upper])(originals[n % 6])
            + rng.choice(["", "\n", " end"]),
        )
        for n in range(48)
    ]
    rows += edge_case_documents()
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = connected_components(
        (fingerprint for _, fingerprint in fingerprints), within_hamming_distance(2)
    )

    def get_canonical_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in near_duplicates(
            documents(spark, rows)
        ).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, fingerprint, get_canonical_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    )
