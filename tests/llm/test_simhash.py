import random
from contextlib import nullcontext

import numpy as np
import pytest
import xxhash

from shoplens.llm.golay import WORD_BITS, find_nearby_codewords
from shoplens.llm.simhash import (
    _tables,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from shoplens.operators.combining import create_literal_table
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import force_large_table_paths, assert_rows, collect_sorted_rows


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force(fingerprints, max_distance):
    for doc_id, doc_fingerprint in fingerprints:
        visited, queue = {doc_fingerprint}, [doc_fingerprint]
        for current in queue:
            neighbours = {
                other
                for _, other in fingerprints
                if (current ^ other).bit_count() <= max_distance
            }
            queue += neighbours - visited
            visited |= neighbours
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in visited and other_id is not None
        ]
        yield doc_id, to_signed_int64(doc_fingerprint), min(ids, default=None)


def flip_random_bits(rng, bits, n):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))


def test_words_one_bit_apart_share_a_codeword():
    # The code is linear, so testing the words below 2^11 (one per syndrome) covers all words.
    words = np.arange(2**11)
    codeword_pairs = set(zip(*find_nearby_codewords(words)))
    assert sorted(set(np.bincount([row for row, _ in codeword_pairs]))) == [1, 6]
    for bit in range(WORD_BITS):
        shared_pairs = codeword_pairs & set(
            zip(*find_nearby_codewords(words ^ (1 << bit)))
        )
        assert {row for row, _ in shared_pairs} == set(words)


@pytest.mark.parametrize("max_distance", range(6))
@pytest.mark.parametrize("n_prints", [1, 10**8, 10**11])
def test_hash_tables_cover_pairs_within_max_distance_at_any_corpus_size(
    n_prints, max_distance
):
    tables = _tables(n_prints, max_distance, 1024)
    rng = random.Random(1)
    for error_bits in (flip_random_bits(rng, 0, max_distance) for _ in range(2000)):
        assert any(
            not error_bits & mask
            and sum(error_bits >> bit & 1 for bit in segment) <= is_decoded
            for segment, is_decoded, mask in tables
        )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = edge_case_rows() + [
        (1, "One"),
        (2, "oNE"),
        (3, "a b\x0bc"),
        (4, "a b c d"),
        (5, "go " * 9),
    ]
    for cluster in range(5):
        text = prose(cluster + 50, 600)
        rows += [
            (100 * cluster + n + 10, f"{text} {prose(n, 2 * n)}") for n in range(8)
        ]
    expected = list(
        brute_force([(doc_id, fingerprint(text)) for doc_id, text in rows], 4)
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    result = find_near_duplicates(corpus(spark, rows))
    assert_rows(result.select("doc_id", "fingerprint", "component_id"), expected)


@pytest.mark.parametrize(
    ("max_distance", "is_huge"), [(4, False), (5, False), (4, True)]
)
def test_chains_and_dense_clusters_match_brute_force(spark, max_distance, is_huge):
    rng, fingerprints = random.Random(2), []
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(12):
            fingerprints.append(
                flip_random_bits(rng, fingerprints[-1], rng.choice([4, 4, 4, 5, 6]))
            )
    fingerprints += [flip_random_bits(rng, fingerprints[0], 3) for _ in range(250)]
    rows = list(enumerate(fingerprints))
    fingerprints_df = create_literal_table(
        spark,
        [(n, to_signed_int64(bits)) for n, bits in rows],
        "doc_id bigint, fingerprint bigint",
    )
    with force_large_table_paths(spark, 60) if is_huge else nullcontext():
        assert_rows(
            group_fingerprints(fingerprints_df, max_distance),
            brute_force(rows, max_distance),
        )


def test_keeps_smallest_doc_id_per_group(spark):
    text = prose(1, 3000)
    documents = corpus(
        spark, [(3, text), (2, f"{text} end"), (None, text), (1, prose(2, 50))]
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,)]
