import pytest

import corpus_pipeline
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEM, LONG_TEXT = prose(900, 30), prose(901, 3000)


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows):
        corpus(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = corpus(spark, [(1, ITEM)], "item_id bigint, text string")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    return run_pipeline


def test_each_stage_removes_only_expected_rows(spark, tmp_path, run_on):
    injected_rows = [
        (1, "404"),
        (2, LONG_TEXT),
        (3, LONG_TEXT),
        (4, f"{LONG_TEXT} kalo"),
        (5, ITEM),
    ]
    rows = [
        (n, prose(n, 50), "aa", "web" if n % 5 else "books") for n in range(100, 400)
    ]
    rows += [(*row, None, None) for row in injected_rows + edge_case_rows()]
    result = run_on(rows)

    before, removed_ids = collect_sorted_rows(corpus(spark, rows, SCHEMA)), []
    for stage_dir in sorted((tmp_path / "stages").iterdir()):
        after = collect_sorted_rows(spark.read.parquet(str(stage_dir)))
        for row in after:
            before.remove(row)
        removed_ids.append({row[0] for row in before})
        before = after
    assert removed_ids[:4] == [{1, 9000, 9001, 9002, 9006}, {2, 9004}, {4}, {5}]
    assert removed_ids[4] and after and collect_sorted_rows(result) == after


def test_handles_empty_corpus(spark, run_on):
    result = run_on([])
    assert result.isEmpty() and result.columns == corpus(spark, [], SCHEMA).columns
