"""Tests for byte-level exact substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm.lookups import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from cohortlens.llm.queries import repeated_byte_report
from cohortlens.llm.suffix_dedup import remove_repeated_bytes
from cohortlens.llm.suffix_sort import HASH_BASE, Suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
    replace_words,
)
from tests.support import rows_by_key, read_input, collect_rows, get_sample_data_dir


def brute_force_dedup(
    doc_ids: list, texts: list[str | None], window: int
) -> list[dict]:
    contents = [(text or "").encode() for text in texts]
    ngrams_per_doc = [
        [content[start : start + window] for start in range(len(content) - window + 1)]
        for content in contents
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    rows = []
    for doc_id, content, ngrams in zip(doc_ids, contents, ngrams_per_doc):
        duplicate_mask = bytearray(len(content))
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            duplicate_mask[start : start + window] = b"x" * window
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(content),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
    return sorted(rows, key=str)


# Hash base 1 makes all anagrams collide; base 0 makes nearly all inputs collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1, 0])
@given(
    content=st.text("ab", min_size=1, max_size=60),
    limit=st.integers(0, 12),
    group_size=st.integers(1, 60),
)
def test_suffixes_are_sorted_despite_hash_collisions(base, content, limit, group_size):
    starts = np.arange(len(content))
    data = np.frombuffer(content.encode(), np.uint8)
    lengths = np.minimum(len(content) - starts, limit)
    order, lcp_lengths = Suffixes(data, starts, lengths, starts // group_size).sort(
        base
    )
    entries = [(start // group_size, content[start : start + limit]) for start in order]
    assert entries == sorted(entries) and sorted(order) == list(starts)
    adjacent_pairs = zip(entries, entries[1:])
    assert lcp_lengths.tolist() == [
        -1,
        *(
            len(commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
            for a, b in adjacent_pairs
        ),
    ]


@pytest.mark.parametrize(
    ("window", "split"),
    [(1, False), (13, False), (13, True), (200, False), (200, True)],
)
def test_remove_repeated_bytes_matches_brute_force(spark, configure, window, split):
    if split:
        configure(MAX_BROADCAST_BYTES, 0)
        configure(MAX_GROUP_ROWS, 2)
    rng = random.Random(window)
    passage = random_text(0, 120, "abcdé漢")
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 199,
        "y" * 200,
        "x" * 201,
        "abc" * 30_000,
        "q" + "abc" * 70 + "r",
        passage * 2,
    ]
    texts += [
        random_text(1, 15_000),
        random_text(1, 15_000)[65_000:66_000],
        *(replace_words(passage, 25, n) for n in range(12)),
    ]
    texts += [
        f"{n}{random_text(2, 60)[:length]}{n}"
        for n, length in enumerate((199, 199, 200, 200, 230))
    ]
    texts += [
        "".join(rng.choices(["a", "b", "ab" * 40, "a" * 90], k=25)) for _ in range(20)
    ]
    doc_ids = [*range(len(texts)), 900, 900, 900, None, None]
    texts += [
        random_text(3, 50),
        random_text(3, 50),
        random_text(4, 50),
        random_text(5, 50),
        random_text(5, 60),
    ]
    result_df = remove_repeated_bytes(
        add_conflicting_columns(documents(spark, texts, doc_ids)), window=window
    )
    assert sorted(collect_rows(result_df), key=str) == brute_force_dedup(
        doc_ids, texts, window
    )


def test_ignores_matches_across_document_boundaries_and_handles_empty_input(spark):
    short_texts = [random_text(0, 50)[:150], random_text(1, 50)[:150]]
    docs_df = documents(spark, short_texts * 2).coalesce(1)
    assert [row["removed"] for row in collect_rows(remove_repeated_bytes(docs_df))] == [
        []
    ] * 4
    assert remove_repeated_bytes(docs_df.limit(0)).isEmpty()


def test_repeated_byte_report_job_matches_brute_force(spark):
    docs = read_input(get_sample_data_dir("sf0.001"), "documents")
    result = rows_by_key(
        repeated_byte_report(spark, get_sample_data_dir("sf0.001")), "doc_id"
    )
    for row in brute_force_dedup(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs], 200
    ):
        counts = [
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["removed"]),
        ]
        assert list(result[row["doc_id"]].values()) == [
            row["doc_id"],
            *counts,
            hashlib.sha256(row["kept"]).hexdigest(),
        ]
