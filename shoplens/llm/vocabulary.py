"""Helpers for loading public BPE vocabularies in tiktoken format and broadcasting them."""

import base64
import os
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shoplens.execution import register_pickle_by_value

register_pickle_by_value(__name__)

ENGLISH_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_MAX_FILE_BYTES = 16 * 2**20

# No lookahead or counted repetition, so this compiles to a small automaton that never backtracks.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the BPE rank file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    file_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file_path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file_path} is too large for a vocabulary.")
    return spark.sparkContext.broadcast(file_path.read_bytes())


def build_tokenizer(vocabulary_bytes: bytes) -> tiktoken.Encoding:
    entries = (line.split() for line in vocabulary_bytes.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "shared", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
