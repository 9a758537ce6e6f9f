"""End-to-end batch jobs that read input directories and publish outputs."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class JobResult(NamedTuple):
    """The published output path and main result table of a job run."""

    path: str
    table: DataFrame
