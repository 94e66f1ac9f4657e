"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from cohortlens.llm.lookups import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from cohortlens.llm.queries import simhash_components
from cohortlens.llm.simhash import (
    MAX_BUCKET_SCAN_SIZE,
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    add_conflicting_columns,
    replace_words,
)
from tests.support import rows_by_key, read_input, collect_rows, get_sample_data_dir

MASK_64_BITS = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(shingles)))
            for bit in range(64)
        ),
        2,
    )


def components(fingerprints: dict[int, int]) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def test_simhash_components_job_matches_brute_force(spark):
    expected = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_input(get_sample_data_dir("sf0.01"), "documents")
    }
    result = rows_by_key(
        simhash_components(spark, get_sample_data_dir("sf0.01")), "doc_id"
    )
    assert {doc_id: row["fingerprint"] for doc_id, row in result.items()} == {
        d: f"{f:016x}" for d, f in expected.items()
    }
    assert {
        doc_id: row["component_id"] for doc_id, row in result.items()
    } == components(expected)


def test_edge_case_texts_and_many_near_duplicates_match_brute_force(spark, configure):
    for config_key, value in (
        (MAX_BROADCAST_BYTES, 0),
        (MAX_GROUP_ROWS, 3),
        (MAX_BUCKET_SCAN_SIZE, 2),
    ):
        configure(config_key, value)
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "two\twords", random_text(1, 270_000)]
    texts += [replace_words(random_text(0, 400), 300, seed) for seed in range(80)]
    result = rows_by_key(
        find_near_duplicate_groups(add_conflicting_columns(documents(spark, texts))),
        "doc_id",
    )
    expected = dict(enumerate(map(fingerprint, texts)))
    assert {
        doc_id: row["fingerprint"] & MASK_64_BITS for doc_id, row in result.items()
    } == expected
    assert {
        doc_id: row["component_id"] for doc_id, row in result.items()
    } == components(expected)


@pytest.mark.parametrize(
    ("distance", "scanned"),
    [(0, 1_000), (1, 1_000), (2, 1_000), (2, 3), (3, 1_000), (3, 20)],
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, configure, distance, scanned
):
    configure(MAX_BUCKET_SCAN_SIZE, scanned)
    rng = random.Random(distance)
    bit_positions = [0, 1, 7, 15, 30, 31, 32, 33, 40, 50, 62, 63]
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
        for _ in range(300)
    }
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    actual_pairs = {
        frozenset(value & MASK_64_BITS for value in row.values())
        for row in collect_rows(
            find_similar_fingerprint_pairs(fingerprints_df, distance)
        )
    }
    assert actual_pairs == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (random_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(7, text_c), (7, text_d), (8, None), (9, "")]
    docs_df = add_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_df))
    expected = [(3, text_a), (None, text_b), (7, text_c), (7, text_d), (8, None)]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated_rows), key=str
    ) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(deduplicated_rows[0])
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
