import random
import string

from shoplens.llm.secret_scan import find_secrets
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import collect_sorted_rows

# All credentials in this file are fake test values and grant no access.
ACCESS_KEY = "AKIA" + "TEST0" * 4
HEX = "0123456789abcdef" * 2
HIGH_ENTROPY_TOKEN = "q8Zr2LxV0pT7mKw4YbN1sDf6"


def found(spark, texts):
    rows = find_secrets(corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_known_secret_patterns_and_boundary_cases(spark):
    cases = {
        "😀é PassWord : 'abc.12' x": [("assign", "PassWord : 'abc.12")],
        '"api_key"="abcdef" apikey=12345': [("assign", 'api_key"="abcdef')],
        "token=token = abcdef": [],
        "to\u212aen=abcdefg": [],
        "secret\t= abcdefg": [],
        f"x {ACCESS_KEY[:20]} {ACCESS_KEY[:19]}": [("access", ACCESS_KEY[:20])],
        f"{HEX[:24]} {HEX[:19]}": [("hex", HEX[:24])],
        f"token: {HEX}": [("assign", f"token: {HEX}"), ("hex", HEX)],
        f"{HIGH_ENTROPY_TOKEN} passwd={HIGH_ENTROPY_TOKEN}": [
            ("random", HIGH_ENTROPY_TOKEN),
            ("assign", f"passwd={HIGH_ENTROPY_TOKEN}"),
        ],
        f"{prose(1, 50_000)} {HIGH_ENTROPY_TOKEN}": [("random", HIGH_ENTROPY_TOKEN)],
    }
    assert found(spark, list(cases)) == list(cases.values())


def test_detects_high_entropy_tokens_across_alphabets(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(a, k=rng.randint(27, 60))) for a in alphabets * 50]
    spans = found(spark, [f"use {key} here" for key in keys])
    assert sum(
        actual == [("random", key)] for actual, key in zip(spans, keys)
    ) >= 0.98 * len(keys)


def test_digests_identifiers_and_long_words_are_not_flagged_as_high_entropy(spark):
    non_secrets = [
        HEX.upper(),
        "123e4567-e89b-12d3-a456-426614174000",
        "orders/id_123e4567-e89b-12d3-a456-426614174000",
        f"org/commit/{HEX}",
        f"sha384-{HIGH_ENTROPY_TOKEN * 2}",
        "2024-01-01T000000Z/1234567890",
        "AbstractSingletonProxyFactoryBean",
        "MAX_CONNECTION_POOL_SIZE_V2",
        "/usr/lib/x86_64-linux-gnu/libcrypto",
        "INTERNATIONALIZATIONS",
        "a" * 100_000 + "g",
    ]
    assert not [
        span
        for spans in found(spark, non_secrets)
        for span in spans
        if span[0] == "random"
    ]


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert collect_sorted_rows(
        find_secrets(corpus(spark, edge_case_rows())), "spans"
    ) == [((),)] * len(edge_case_rows())
    assert find_secrets(corpus(spark, [])).isEmpty()
