"""Detect secrets in text with an Aho-Corasick keyword prefilter, regex matching and checksum validation."""

import hashlib
import heapq
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.batches import decoded, make_sliced_udf, utf8_bytes

# Base62 and Base58 alphabets, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Lowercase the input and map every hex digit to "0", so the automaton can match a long hex run as a single keyword.
_NORMALIZATION_TABLE = re.sub(b"[0-9a-f]", b"0", bytes(range(256)).lower())

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords`` (case-insensitive). A match that fails
    ``is_valid`` is discarded, but its characters are still consumed and are not rescanned for this rule.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE62
    )


def _has_base58_checksum(match: re.Match) -> bool:
    raw = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _has_luhn_checksum(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match["number"]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Secrets detected by pattern alone: password and key assignments, cloud access key IDs, and long hex strings.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
)

# Secrets validated by checksum: GitHub and npm tokens, extended wallet keys, and labelled card numbers.
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})",
        _has_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        _has_base58_checksum,
    ),
    SecretRule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)[^\d\n]{0,20}(?P<number>[2-6]\d{3}([ -]?)(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\d)",
        _has_luhn_checksum,
    ),
)


class SecretScanner:
    """Scans a single text for secrets that match the given rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._longest = max(len(keyword) for rule in rules for keyword in rule.keywords)
        self._automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_normalize_text, rule.keywords):
                self._automaton.add_word(
                    keyword,
                    (*self._automaton.get(keyword, ()), (len(keyword), rule_idx)),
                )
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start offset and then by rule order."""
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_idx in self._hits(text):
            if start >= last_match_ends[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_match_ends[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    spans.append((self._rules[rule_idx].kind, start, match.end()))
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start, rule index) for each keyword match, sorted by start offset.

        The automaton emits matches by end offset, so they are buffered in a heap and reordered.
        """
        pending = []
        for end_idx, entries in self._automaton.iter(_normalize_text(text)):
            while pending and pending[0][0] <= end_idx - self._longest:
                yield heapq.heappop(pending)
            for length, rule_idx in entries:
                heapq.heappush(pending, (end_idx + 1 - length, rule_idx))
        yield from sorted(pending)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[SecretRule] = PATTERN_RULES + CHECKSUM_RULES,
) -> DataFrame:
    """Add a ``secrets`` column: an array of (kind, start, end) spans in code points, with ``end`` exclusive.

    Spans of the same kind are leftmost, non-overlapping matches; spans of different kinds may overlap. Spans are
    sorted by start offset, then by rule order. The secret values are not copied into the result.

    Each row is scanned in full and independently, without a shuffle, so duplicate rows produce duplicate results.
    Null or empty text has no secrets. Other columns are preserved, and an existing ``secrets`` column is overwritten.
    Empty input produces empty output.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    scanner = SecretScanner(rules)
    scan_udf = make_sliced_udf(
        lambda texts: [scanner.scan(doc) for doc in decoded(texts)], _SPANS_TYPE
    )
    return docs.withColumn("secrets", scan_udf(utf8_bytes(text)))


def _normalize_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
