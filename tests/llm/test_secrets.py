"""Tests for pattern-based and novelty-based secret detection. All credentials are fake."""

import random
import string

import pytest

from snapledger.llm import plans
from snapledger.llm.secrets import (
    NoveltyConfig,
    SecretFinder,
    find_common_identifiers,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset


def make_fake_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_novel_secrets(text, identifiers=()):
    spans = SecretFinder(identifiers, NoveltyConfig()).spans(text)
    return [text[start:end] for kind, start, end, _ in spans if kind == "novel"]


def assert_known_secret_spans_match(spark, data_dir):
    actual = plans.secret_spans(spark, str(data_dir)).collect()
    expected = [brute_force.find_secrets(*row) for row in collect_rows(spark, data_dir)]
    assert row_multiset(row[:5] for row in actual) == row_multiset(expected)
    for row in actual:
        known_spans = [
            span for span in row.spans.split(",") if not span.startswith("novel")
        ]
        assert brute_force.sha256(",".join(known_spans)) == row.base_sha256


def test_pattern_spans_match_brute_force_on_sample_data(spark, sample_dir):
    assert_known_secret_spans_match(spark, sample_dir)


def test_pattern_spans_match_brute_force_on_edge_cases(spark, tmp_path):
    texts = [
        "😀é PassWord' : 'abc.de' token=short secret=token=abcdef ſecret=abcdefg",
        f"AKIA{'Z' * 16} AKIA{'Z' * 15} {'ab' * 12} {'c' * 23} APIKEY={'0' * 30}",
        f"{LONG_TEXT} Bearer {make_fake_key(1)} api_key:{'x' * 50_000}",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_known_secret_spans_match(spark, tmp_path)


@pytest.mark.parametrize("length", [16, 24, 64])
def test_detects_random_strings_only_in_sensitive_context(length):
    for seed in range(30):
        key = make_fake_key(seed, length)
        filler = generate_prose(seed)
        assert find_novel_secrets(f"{filler} Authorization: Bearer {key} {filler}") == [
            key
        ]
        assert find_novel_secrets(
            f"db://admin:{key}@host or db://admin:{key}@spare"
        ) == [key, key]
        assert find_novel_secrets(f"{filler} the build is {key} {filler}") == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    ", "\\n"])
@pytest.mark.parametrize("last_length", [6, 42])
def test_detects_every_line_of_private_key(line_end, last_length):
    # Fake key, generated for this test.
    body = [
        *(make_fake_key(seed, 64) for seed in range(25)),
        f"{make_fake_key(25, last_length)}==",
    ]
    lines = ["-----BEGIN PRIVATE KEY-----", *body, "-----END PRIVATE KEY-----"]
    escape_char = "n" if line_end == "\\n" else ""
    assert find_novel_secrets(line_end.join(lines)) == [
        escape_char + line for line in body
    ]


def test_detects_jwt_segments_and_ignores_trailing_text():
    # Fake token, generated for this test.
    header, payload, signature = (
        make_fake_key(length, length) for length in (56, 90, 43)
    )
    token = f"Bearer {header}.{payload}.{signature}"
    trailing_text = make_fake_key(0)
    for separator in (" ", ". ", ".\n", "\n\n", "\nbuild\n"):
        assert find_novel_secrets(f"{token}{separator}{trailing_text}") == [
            header,
            payload,
            signature,
        ]
    assert find_novel_secrets(f"Bearer {header}.e30.{signature}") == [header, signature]


@pytest.mark.parametrize(
    "name",
    [
        "getDefaultCredentialsProvider",
        "YOUR_ACCESS_TOKEN_HERE",
        "x1" * 20,
        "connection_timeout_value",
    ],
)
def test_ignores_compressible_identifiers_and_placeholders(name):
    assert find_novel_secrets(f"auth header uses {name} by default") == []


def test_common_identifiers_prime_compression_dictionary(spark):
    name = "zqWyvxJukbGhoft"
    template = "the key is in {}Pf"
    docs_df = documents(
        spark, [(1, f"call {name}Pf()"), (2, f"{name}Pf, once_only"), (3, None)]
    )
    assert find_common_identifiers(docs_df) == [f"{name}Pf"]
    assert find_novel_secrets(template.format(name)) == [f"{name}Pf"]
    assert (
        find_novel_secrets(template.format(name), find_common_identifiers(docs_df))
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
