import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, digits

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm.queries import secret_spans
from gridtally.llm.secret_scan import (
    ALLOW_LIST,
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    index_by_doc_id,
    make_df,
    records,
)

# All credentials are synthetic test data.
HEX_TOKEN = "9f3c1a7e5b2d8c4f6a0e7b1d3c5f9a2e4b6d8c0f"
AWS_ACCESS_KEY = "AKIA" + "Q7ZP3XW9RT2MVB5K"
HIGH_ENTROPY_TOKEN = "tR8/qLz2Wm+Xc5NvB7yKd1HsJ9pG4fUa"
TRICKY = [
    f'😀 é Token = "{HEX_TOKEN}" and API_KEY:{AWS_ACCESS_KEY}',
    "password=1234567 passwd' : '12345678' secret\t= notmatched1",
    "token=token = swallowed1 apikey=a.b=c/d+e_f-g",
    "toKen=kelvin123 ſecret=longs1234",
    f"{HEX_TOKEN[:31]} x{HEX_TOKEN[:32]}G {AWS_ACCESS_KEY[:15]} AKIA{AWS_ACCESS_KEY[:16]} {HEX_TOKEN.upper()}",
    "0" * 100_000 + " " + corpus.make_text(1, 200_000) + f" {AWS_ACCESS_KEY}",
]


def find_pattern_matches(text):
    keyword = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){keyword}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [formatted_span for _, _, formatted_span in sorted(spans)]


def test_pattern_detection_matches_reference_regex_search(spark, tmp_path):
    texts = [
        *TRICKY,
        *corpus.EDGE_CASE_TEXTS,
        *(text for _, text in corpus.sample_rows()),
    ]

    actual = index_by_doc_id(
        secret_spans(
            spark, corpus.write_corpus(tmp_path, documents=[*enumerate(texts)])
        )
    )

    assert actual[0]["spans"].startswith(
        "assign:4:53,hex:13:53,entropy_hex:13:53,assign:59:87,acc"
    )
    for doc_id, text in enumerate(texts):
        row, expected = actual[doc_id], find_pattern_matches(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"\b(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # The credentials are synthetic test data.
    documents = [(0, "é my_password = 'hunter2222'"), (1, "password = 'hunter2'")]

    actual = index_by_doc_id(
        secret_spans(spark, corpus.write_corpus(tmp_path, documents=documents))
    )

    assert [actual[doc_id]["spans"] for doc_id in (0, 1)] == ["assign:5:27", ""]
    assert actual[0]["base_sha256"] == hashlib.sha256(b"assign:5:27").hexdigest()


@given(st.text("abcde", max_size=40), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    def entropy(window):
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    expected = [
        entropy(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_secrets_without_keywords_even_in_low_entropy_text(spark):
    texts = [
        f"key is {HIGH_ENTROPY_TOKEN}.",
        f"{'z' * 500}{HIGH_ENTROPY_TOKEN}{'z' * 500}",
        HEX_TOKEN.upper(),
    ]

    actual = index_by_doc_id(find_secrets(make_df(spark, [*enumerate(texts)])))

    assert actual[0]["secrets"] == [{"kind": "entropy_base64", "start": 7, "end": 39}]
    ((_, start, end),) = (span.values() for span in actual[1]["secrets"])
    assert 490 < start <= 500 and 532 <= end < 542
    assert actual[2]["secrets"][0] == {"kind": "entropy_hex", "start": 0, "end": 40}


@pytest.mark.parametrize(
    "letters", [ascii_lowercase, ascii_letters], ids=["small", "mixed"]
)
@pytest.mark.parametrize("length", [20, 23, 24, 32])
def test_redacts_random_keys_of_at_least_twenty_characters(letters, length):
    # The keys are synthetic test data.
    keys = [
        "".join(random.Random(n).choices(letters + digits, k=length))
        for n in range(1000)
    ]

    redacted = [SecretScanner()._blank(f"use {key} here", "_") for key in keys]

    assert redacted.count("use _ here") >= 960


def test_does_not_redact_long_words_names_or_numbers():
    text = (
        "donaudampfschifffahrtskapitaen quarterlybudgetwork2024 QuickBrownFoxJumpsOver"
    )
    text += " 9081726354019283746509 backup_2024_q3_final_v2"

    assert SecretScanner()._blank(text, "_") == text


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    benign_texts = [
        "7c9e6679-7425-40de-944b-e07fc1f90ae7",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "org/docs/v2/QuickBrownFoxJumps_over-the-lazy-dog",
        f"sha512-{HIGH_ENTROPY_TOKEN}",
    ]
    docs_df = make_df(
        spark, [*enumerate([*benign_texts, f"token={HIGH_ENTROPY_TOKEN}"])]
    )

    def detect_kinds(allow_list):
        rows = records(find_secrets(docs_df, SecretScanner(allow_list=allow_list)))
        return [{span["kind"] for span in row["secrets"]} for row in rows]

    assert detect_kinds([*ALLOW_LIST, re.escape(HIGH_ENTROPY_TOKEN)]) == [set()] * len(
        benign_texts
    ) + [{"assign"}]
    assert all("entropy_base64" in kinds for kinds in detect_kinds([])[1:])


def test_redaction_replaces_each_secret_once_and_preserves_other_data(spark):
    clean_rows = [*EDGE_CASE_ROWS, *INVALID_KEY_ROWS]
    secret_rows = [(50, TRICKY[0]), (51, HIGH_ENTROPY_TOKEN)]
    redacted_rows = [
        (50, '😀 é Token = "[SECRET]" and API_KEY:[SECRET]'),
        (51, "[SECRET]"),
    ]

    redacted_df = redact_secrets(make_df(spark, [*clean_rows, *secret_rows]))

    assert records(redacted_df) == records(
        make_df(spark, [*clean_rows, *redacted_rows])
    )
    assert records(find_secrets(make_df(spark, []))) == []
