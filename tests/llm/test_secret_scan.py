"""Tests for secret scanning. All passwords, keys, tokens and card numbers in this file are fake."""

import hashlib
import re
import string
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.queries import secret_findings
from cohortlens.llm.secret_scan import (
    CHECKSUM_RULES,
    PATTERN_RULES,
    SecretScanner,
    find_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import rows_by_key, read_input, collect_rows, get_sample_data_dir

SCANNER = SecretScanner(PATTERN_RULES + CHECKSUM_RULES)
FRAGMENTS = [
    *"password PassWd secre token api_KEY apikey toKen \u017fecret AKIA akia ABCDEF123456 = : \" ' é 😀 x".split(),
    *("0123456789abcdef", "0123456789abcde", " ", "\n"),
]


def naive_regex_search(text: str) -> list[tuple[str, int, int]]:
    """Find the three pattern-based secret types by running each regex over the full text."""
    assignments = re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        text,
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_prefilter_has_no_false_negatives(fragments):
    text = "".join(fragments)
    assert SCANNER.scan(text) == naive_regex_search(text)


def test_checksum_rules_require_valid_checksum():
    body = "MadeUp" * 5
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    wallet_key = payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    secrets = {
        "service_token": f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}",
        "wallet_key": encode_base_n(
            int.from_bytes(wallet_key), re.sub("[0OIl]", "", base62), 111
        ),
        "card": "Card no. 4111 1111 1111 1111",
    }
    for kind, secret in secrets.items():
        assert SCANNER.scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
        assert SCANNER.scan(secret[:-1] + ("2" if secret[-1] != "2" else "3")) == []


def test_handles_edge_case_rows(spark):
    long_text = "😀 " * 500_000 + "token=" + "ab" * 20
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, long_text, long_text],
            [*range(len(EDGE_CASE_TEXTS)), None, None],
        )
    )
    result = collect_rows(find_secrets(docs_df.selectExpr("*", "1 AS secrets")))
    expected = [("assign", 1_000_000, 1_000_046), ("hex", 1_000_006, 1_000_046)]
    actual = [[tuple(span.values()) for span in row["secrets"]] for row in result]
    assert actual == [[]] * len(EDGE_CASE_TEXTS) + [expected] * 2
    assert_conflicting_columns_preserved(result[0])
    assert find_secrets(docs_df.limit(0)).isEmpty()


def test_secret_findings_job_matches_naive_regex_search(spark):
    result = rows_by_key(
        secret_findings(spark, get_sample_data_dir("sf0.01")), "doc_id"
    )
    for doc in read_input(get_sample_data_dir("sf0.01"), "documents"):
        spans = naive_regex_search(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(result[doc["doc_id"]].values()) == [
            doc["doc_id"],
            *counts,
            digest,
            serialized_spans,
        ]
    assert any(row["spans"] for row in result.values())
