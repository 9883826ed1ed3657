"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import math
import random
import re
import string
import sysconfig
from pathlib import Path

import numpy as np
import pyspark
import pytest
from pyspark.sql import functions as F
from holdfast.llm.secret_scan import (
    ENCODINGS,
    run_randomness_tests,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples
from tests.support import collect_dicts

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 20),
    ("hex", r"[0-9a-f]+", 0, 0, 24),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ),
    *(
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "deadbeef",
        "abcde",
        "x.y",
        "token=",
        "secret: ",
    ),
]
NON_SECRET_TEXTS = [
    "internationalisations",
    "Donaudampfschifffahrtsgesellschaft",
    "PNEUMONOULTRAMICROSCOPICSILICOVOLCANOCONIOSIS",
    "getElementsByTagNameInDocumentOrder",
    "/usr/local/share/applications/editor",
    "snake_case_identifier_with_many_parts",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "314159265358979323846",
    "-" * 40,
    "Zz" * 20,
    "http://www.apache.org/licenses/LICENSE-2.0",
    "InvalidFileException",
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, flags, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def p_value(candidate: str) -> float:
    encoding = next(enc for enc in ENCODINGS if re.search(enc.pattern, candidate))
    symbols = candidate.translate(str.maketrans("-_", "+/"))
    n = len(candidate)
    expected = np.array(
        [n * len(cell) / len(encoding.alphabet) for cell in encoding.cells]
    )
    statistic = (
        ([sum(map(symbols.count, cell)) for cell in encoding.cells] - expected) ** 2
        / expected
    ).sum()
    for symbol_to_value in (encoding.marked.count, encoding.alphabet.index):
        alphabet_values = list(map(symbol_to_value, encoding.alphabet))
        values = (
            list(map(symbol_to_value, symbols)) - np.mean(alphabet_values)
        ) / np.std(alphabet_values)
        statistic += (values[1:] @ values[:-1]) ** 2 / (n - 1)
    noncentrality = n * encoding.departure
    dof = len(encoding.cells) + 1
    variance = (noncentrality + dof / 2) / (noncentrality + dof)
    z = (math.sqrt(statistic) - math.sqrt(noncentrality + dof - variance)) / math.sqrt(
        variance
    )
    return math.exp(-np.logaddexp(0, -1.5976 * z - 0.070566 * z**3))


def by_randomness(text: str) -> list[tuple[int, int]]:
    """Score each candidate in plain Python and return the spans selected by the Benjamini-Hochberg procedure."""
    candidates = (
        match
        for match in re.finditer("[A-Za-z0-9+/_-]{20,}", text)
        if not match[0].isdigit()
    )
    scored = sorted((p_value(match[0]), match.span()) for match in candidates)
    n_significant = max(
        (
            rank
            for rank, (p, _) in enumerate(scored, start=1)
            if p <= 0.05 * rank / len(scored)
        ),
        default=0,
    )
    return sorted(span for _, span in scored[:n_significant])


def detect_secret_kinds(spark, texts: list[str]) -> list[list[str]]:
    results = sorted(
        collect_dicts(scan_secrets(make_documents_df(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [[span["kind"] for span in row["spans"]] for row in results]


def test_randomness_statistics_match_textbook_formulas(spark):
    token = "3fa9c0de41b7885e2d6f0a13"
    values = np.array([int(symbol, 16) for symbol in token])
    n = len(values)
    z_scores = (values - 7.5) / np.std(np.arange(16))
    runs = 1 + np.count_nonzero(np.diff(values >= 8))
    actual = spark.range(1).select(run_randomness_tests(F.lit(token))).first()[0]
    assert actual.chi_squared == pytest.approx(
        ((np.bincount(values // 2, minlength=8) - n / 8) ** 2 / (n / 8)).sum()
    )
    assert actual.runs == pytest.approx((runs - (n + 1) / 2) / np.sqrt((n - 1) / 4))
    assert actual.serial == pytest.approx(z_scores[1:] @ z_scores[:-1] / np.sqrt(n - 1))
    simulated = np.random.default_rng(0).noncentral_chisquare(9, n, 10**6)
    assert actual.p_value == pytest.approx(
        np.mean(simulated < actual.chi_squared + actual.runs**2 + actual.serial**2),
        abs=0.005,
    )


def test_detects_random_keys_in_every_encoding(spark):
    rng = random.Random(0)
    encoders = [
        base64.b16encode,
        base64.b32encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    ]
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(50)
    ]
    keys += [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(50)
    ]
    assert (
        np.mean(
            [
                "random" in kinds
                for kinds in detect_secret_kinds(
                    spark, [f"see {key}, then" for key in keys]
                )
            ]
        )
        > 0.97
    )


def test_long_non_secret_strings_are_not_flagged(spark):
    assert detect_secret_kinds(spark, NON_SECRET_TEXTS) == [[]] * len(NON_SECRET_TEXTS)


def test_low_false_positive_rate_on_source_code_identifiers_paths_and_urls(spark):
    source_files = [
        *Path(sysconfig.get_path("stdlib")).glob("*.py"),
        *Path(pyspark.__file__).parent.rglob("*.py"),
    ]
    tokens = {
        token
        for file in source_files
        for token in re.findall("[A-Za-z0-9+/_-]{20,}", file.read_text(errors="ignore"))
    }
    # Exclude hex digests, which really are random and would not be false positives.
    non_secrets = sorted(
        token for token in tokens if not re.search("[0-9a-fA-F]{12}", token)
    )
    assert (
        len(non_secrets) > 3000
        and np.mean(
            ["random" in kinds for kinds in detect_secret_kinds(spark, non_secrets)]
        )
        < 0.001
    )


def test_random_spans_match_reference_and_long_blob_is_single_span(spark):
    rng = random.Random(0)

    def make_candidate() -> str:
        """Generate a random key with an optional non-secret suffix, so some cases fall near the detection threshold."""
        key = "".join(
            rng.choices(rng.choice(ENCODINGS).alphabet, k=rng.randint(10, 30))
        )
        return key + rng.choice(NON_SECRET_TEXTS)[: rng.choice([0, 0, 10, 40])]

    texts = [
        " é ".join(make_candidate() for _ in range(rng.randint(1, 12)))
        for _ in range(200)
    ]
    texts.append(
        f"😀 {base64.b64encode(rng.randbytes(15_000)).decode()} {NON_SECRET_TEXTS[0]}"
    )
    results = sorted(
        collect_dicts(scan_secrets(make_documents_df(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    random_spans = [
        [
            (span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] == "random"
        ]
        for row in results
    ]
    assert random_spans == list(map(by_randomness, texts)) and random_spans[-1] == [
        (2, 20_002)
    ]


def test_multiple_testing_correction_suppresses_short_key_among_many_candidates(spark):
    short_key = "q7Zk2LwX9aPe4TnB0vRy"
    long_key = base64.b64encode(random.Random(1).randbytes(60)).decode()
    filler = " ".join(NON_SECRET_TEXTS[:2] * 200)
    assert detect_secret_kinds(
        spark, [short_key, f"{filler} {short_key}", f"{filler} {long_key}"]
    ) == [["random"], [], ["random"]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (
            60,
            f'😀 token = "{"ab12" * 8}" and AKIA{"Q" * 16}',
            '😀 token = "[SECRET]" and [SECRET]',
        ),
        (61, f"password=xy.{'0' * 30}.z rest", "password=[SECRET] rest"),
        (62, "f" * 24, "[SECRET]"),
        (
            63,
            ("é😀\n" * 170 + "token=abcdef ") * 300,
            ("é😀\n" * 170 + "token=[SECRET] ") * 300,
        ),
        (
            64,
            f"blob {base64.b64encode(random.Random(0).randbytes(3 * (2**16 + 1))).decode()} end",
            "blob [SECRET] end",
        ),
        *((doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == to_sorted_tuples(
        (doc_id, text) for doc_id, _, text in rows
    )
