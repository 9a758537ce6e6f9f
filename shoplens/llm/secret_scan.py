"""Secret detection based on known patterns and tokenization efficiency.

A BPE tokenizer encodes natural language in few tokens but needs nearly one token per character for
random strings. A low characters-per-token ratio therefore flags keys that match no known pattern.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.execution import register_pickle_by_value
from shoplens.llm.arrays import use_small_batches
from shoplens.llm.corpus import DOCUMENT_KEY, select_keyed_text
from shoplens.llm.vocabulary import (
    ENGLISH_VOCABULARY,
    broadcast_vocabulary,
    build_tokenizer,
)

register_pickle_by_value(__name__)

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.A,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Hex lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
# Random-looking but not secret: digests (bare or prefixed), UUIDs, ULIDs, numbers and timestamps.
_ALLOWLIST_PATTERNS = [
    *(rf"(?:0x)?[0-9a-fA-F]{{{length}}}" for length in _DIGEST_LENGTHS),
    r"(?:md5|sha\d+)-.+",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    r"[0-9]+(?:T[0-9]+Z?)?",
]
_ALLOWLIST_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(_ALLOWLIST_PATTERNS)})(?![A-Za-z0-9])"
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_VOWEL_PATTERN = re.compile("[aeiouy]", re.I)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SCHEMA = "doc_id bigint, text_hash bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"


def find_secrets(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and secret ``spans`` (kind, start, end).

    Offsets are zero-based code point indices with an exclusive end. Spans are sorted by start, then
    by kind in this order:

    - ``assign``: a keyword such as "password", then ``=`` or ``:`` and a value of 6+ characters.
    - ``access``: a cloud access key id.
    - ``hex``: 24 or more lowercase hex digits.
    - ``random``: a run of key characters not fully covered by the spans above. After allowlisted
      digests and ids are removed, it must have at least ``min_length`` characters and fewer than
      ``max_chars_per_token`` characters per token.

    Null and empty texts have no spans. Rows are scanned independently without a shuffle, so
    duplicate rows and rows with a null id each get a result. Long texts are not truncated, other
    columns are ignored, and empty input produces empty output.
    """
    use_small_batches(documents.sparkSession)
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, vocabulary_path, ENGLISH_VOCABULARY
    )
    candidate_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
    prefilter = "|".join(
        p.pattern
        for p in (
            _ASSIGNMENT_PATTERN,
            _ACCESS_KEY_PATTERN,
            _HEX_RUN_PATTERN,
            candidate_pattern,
        )
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(vocabulary.value)

        def is_random(candidate: str) -> bool:
            candidate = _ALLOWLIST_REGEX.sub("", candidate)
            if len(candidate) < min_length or _is_identifier(candidate):
                return False
            # Vocabularies contain few uppercase words, so all-caps text would otherwise look random.
            normalized = (
                candidate.lower()
                if candidate.isalpha() and candidate.isupper()
                else candidate
            )
            return len(candidate) < max_chars_per_token * len(
                tokenizer.encode_ordinary(normalized)
            )

        for batch in batches:
            spans = [[]] * len(batch)
            # Prefilter with one regex pass in Arrow so Python skips the many texts with no match.
            for i in np.flatnonzero(pc.match_substring_regex(batch["text"], prefilter)):
                spans[i] = _find_secret_spans(
                    batch["text"][i].as_py(), candidate_pattern, is_random
                )
            yield batch.select(DOCUMENT_KEY).append_column(
                "spans", pa.array(spans, pa.list_(_SPAN_TYPE))
            )

    return select_keyed_text(documents).mapInArrow(scan_batches, _SCHEMA)


def _is_identifier(candidate: str) -> bool:
    """Return whether the string is mostly a sequence of words, as in snake_case, camelCase or paths."""
    words = [
        part
        for part in _IDENTIFIER_PART_PATTERN.findall(candidate)
        if len(part) >= 3 and _VOWEL_PATTERN.search(part)
    ]
    letters = "".join(words)
    return (
        len(words) > 1
        and len(letters) >= 0.8 * sum(map(str.isalnum, candidate))
        and len(_VOWEL_PATTERN.findall(letters)) >= 0.25 * len(letters)
    )


def _find_secret_spans(
    text: str, candidate_pattern: re.Pattern, is_random: Callable[[str], bool]
) -> list[tuple[str, int, int]]:
    assignments = (
        m
        for m in _ASSIGNMENT_PATTERN.finditer(text)
        if len(m[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (
            assignments,
            _ACCESS_KEY_PATTERN.finditer(text),
            _HEX_RUN_PATTERN.finditer(text),
        ),
    )
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    is_covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        is_covered[start:end] = True
    spans += [
        (RANDOM_KIND, *match.span())
        for match in candidate_pattern.finditer(text)
        if not is_covered[match.start() : match.end()].all() and is_random(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
