"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and returns a
subset of the rows in ``docs`` with all columns unchanged. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplens.execution import new_scratch_path
from shoplens.llm.decontamination import drop_contaminated
from shoplens.llm.exact_dedup import drop_exact_duplicates
from shoplens.llm.language_id import fit_language_models, filter_by_language
from shoplens.llm.mixing import CorpusMixture
from shoplens.llm.simhash import drop_near_duplicates
from shoplens.session import build_session
from shoplens.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language.

    Rows are not dropped just because ``lang`` is null or incorrect.
    """
    return filter_by_language(docs, fit_language_models(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of words. Those with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing across sources, languages and topics.

    A null source or language forms its own group. Documents with no words are never sampled.
    """
    return CorpusMixture(docs).sample()


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new subdirectory of ``output_dir``, which the next stage reads.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output_dir}/{stage_number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a training corpus from raw documents."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    arguments = parser.parse_args()
    corpus = run(build_session("corpus-pipeline"), arguments.data, arguments.output)
    print(f"Kept {corpus.count()} documents.")
