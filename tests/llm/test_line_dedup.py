import random
from contextlib import nullcontext
from os.path import commonprefix

import pytest

from shoplens.llm.line_dedup import deduplicate_lines
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import force_large_table_paths, assert_rows


def is_within_edit_distance(left, right, max_edits):
    if left == right or abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    start = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(left[start + i :], right[start + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(rows, max_edits):
    seen_lines = []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip():
                removed += [line_no] * any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                )
                seen_lines.append(line)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) if text else 0, tuple(
            removed
        )


def apply_random_edit(rng, line):
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize(
    ("edits", "is_huge"), [(0, False), (1, False), (1, True), (2, False)]
)
def test_deduplication_matches_brute_force(spark, without_python, edits, is_huge):
    rng = random.Random(edits)
    lines = ["", " ", "a", "ab", "aaaaaaaaa", *(prose(n, 1 + n % 6) for n in range(25))]
    for _ in range(500):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            line = apply_random_edit(rng, line)
        lines.append(line)
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    with force_large_table_paths(spark, 8) if is_huge else nullcontext():
        result = deduplicate_lines(corpus(spark, rows), edits)
        assert_rows(result.drop("text_hash"), brute_force(rows, edits))


def test_detects_single_edit_at_every_position(spark):
    rows = []
    for length in (36, 37):
        for pos in range(length + 1):
            for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1)):
                line = prose(len(rows), 20)[:length]
                rows.append(
                    (
                        len(rows),
                        f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}",
                    )
                )
    result = deduplicate_lines(corpus(spark, rows))
    assert_rows(
        result.select("doc_id", "removed_lines"), [(doc_id, (1,)) for doc_id, _ in rows]
    )


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = dict(edge_case_rows())[9003]
    one_edit, two_edits = (
        f"{long_line[:-9]}#{long_line[-9:]}",
        f"{long_line[:-99]}##{long_line[-99:]}",
    )
    result = deduplicate_lines(
        corpus(spark, [*edge_case_rows(), (9998, one_edit), (9999, two_edits)])
    )
    unchanged = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert_rows(
        result.select("doc_id", "text"), [*unchanged, (9998, ""), (9999, two_edits)]
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(corpus(spark, [])).isEmpty()
