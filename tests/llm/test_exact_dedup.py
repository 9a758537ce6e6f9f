from collections import Counter
from contextlib import nullcontext
from hashlib import sha256

import pytest

from shoplens.execution import store
from shoplens.llm.digest_index import DigestIndex
from shoplens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_history_index,
)
from shoplens.operators.combining import create_literal_table
from tests.llm.samples import corpus, edge_case_rows
from tests.support import force_large_table_paths, assert_rows, collect_sorted_rows


def digest(number):
    return sha256(str(number).encode()).digest()


@pytest.mark.parametrize("n_indexed", [0, 1, 3000])
def test_index_is_minimal_perfect_hash_and_rejects_unknown_digests(spark, n_indexed):
    entries = [(digest(n), n) for n in range(n_indexed)]
    index = DigestIndex.build(
        create_literal_table(spark, entries, "digest binary, winner bigint")
    )
    shards = index.shards.collect()
    assert sum(len(shard.winners) for shard in shards) == n_indexed
    assert (
        sum(int.from_bytes(shard.bits, "big").bit_count() for shard in shards)
        == n_indexed
    )

    probe_df = create_literal_table(
        spark, [(digest(n), n) for n in range(9000)], "digest binary, n bigint"
    )
    assert_rows(
        index.probe(store(probe_df)).drop("digest"),
        [(n, n < n_indexed, n if n < n_indexed else None) for n in range(9000)],
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_keeps_largest_id_among_duplicate_texts(spark, is_huge):
    rows = [(n * 50, "hot" if n % 3 else f"text {n % 70}") for n in range(170)]
    rows += [
        *edge_case_rows(),
        (None, "hot"),
        (1, "Hot"),
        (2, "hot "),
        (3, "low"),
        (4, "low"),
    ]
    normalized_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = []
    for (doc_id, text), n_rows in Counter(normalized_rows).items():
        ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        keep_id = max((i for i in ids if i is not None), default=None)
        hex_digest = sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, keep_id, len(ids), doc_id == keep_id, hex_digest, n_rows)
        )
    with force_large_table_paths(spark, 20) if is_huge else nullcontext():
        assert_rows(
            find_exact_duplicates(corpus(spark, rows)).drop("text_hash"), expected
        )


def test_incremental_dedup_verifies_saved_index_matches_against_text(spark, tmp_path):
    history = [(1, "old"), (2, "old"), (3, "since edited")]
    build_history_index(corpus(spark, history)).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    new_rows = [
        (10, "old"),
        (11, "new"),
        (12, "new"),
        (13, "since edited"),
        (14, "since edited"),
    ]
    edited_history_df = corpus(spark, [*history[:2], (3, "")])
    result_df = find_exact_duplicates(corpus(spark, new_rows), edited_history_df, index)
    assert_rows(
        result_df.select("doc_id", "keep_id", "kept"),
        [
            (10, 2, False),
            (11, 12, False),
            (12, 12, True),
            (13, 14, False),
            (14, 14, True),
        ],
    )


def test_keeps_one_copy_of_identical_rows(spark):
    docs_df = corpus(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    )
    expected_df = corpus(spark, [(2, "a"), (4, ""), (None, "b")])
    assert_rows(drop_exact_duplicates(docs_df), collect_sorted_rows(expected_df))
