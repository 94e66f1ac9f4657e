"""Tests for SpotSigs signatures and near-duplicate matching against a brute-force reference."""

import re
from collections.abc import Iterator
from itertools import combinations, islice

import pytest
from pyspark.sql.functions import array, lit, sequence, sort_array, xxhash64

from cohortlens.llm.lookups import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from cohortlens.llm.spotsigs import (
    STOPWORDS,
    is_near_duplicate,
    jaccard,
    match_fingerprints,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    add_conflicting_columns,
    replace_words,
)
from tests.support import (
    rows_by_key,
    get_physical_plan,
    read_input,
    collect_rows,
    get_sample_data_dir,
)


def chains(text: str) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())

    def iter_content_words_after(position: int) -> Iterator[str]:
        return (
            words[i]
            for i in range(position + 1, len(words))
            if words[i] not in STOPWORDS
        )

    spot_signatures = {
        (word, *islice(iter_content_words_after(position), 2))
        for position, word in enumerate(words)
        if word in STOPWORDS
    }
    fallback_shingles = {
        tuple(words[position : position + 3]) for position in range(len(words))
    }
    return frozenset(
        {signature for signature in spot_signatures if len(signature) > 1}
        or fallback_shingles
        or {(text,)}
    )


@pytest.mark.parametrize(
    ("text", "settings", "expected"),
    [
        ("The cat sat on a MAT, the", {}, ["the cat sat", "on mat", "a mat"]),
        (
            "a one two the three four five",
            {"spot_distance": 2},
            ["a two four", "the four"],
        ),
        (
            "one two three four",
            {},
            ["one two three", "two three four", "three four", "four"],
        ),
        ("?!", {}, ["?!"]),
    ],
)
def test_signatures_match_hand_computed_examples(spark, text, settings, expected):
    expected_hashes = sort_array(
        array(*(xxhash64(*map(lit, chain.split())) for chain in expected))
    )
    row = (
        with_fingerprints(documents(spark, [text]), **settings)
        .select("signatures", expected_hashes)
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(("similarity", "shuffled"), [(0.8, False), (0.5, True)])
def test_match_fingerprints_matches_all_pairs_comparison(
    spark, configure, similarity, shuffled
):
    if shuffled:
        configure(MAX_BROADCAST_BYTES, 0)
        configure(MAX_GROUP_ROWS, 3)
    texts = [
        row["text"] for row in read_input(get_sample_data_dir("sf0.001"), "documents")
    ]
    base_text = max(texts, key=lambda text: len(chains(text)))[:3_000]
    texts += [
        replace_words(base_text, 15 + 2 * seed, seed)[: 3_000 - 40 * seed]
        for seed in range(30)
    ]
    matches = match_fingerprints(
        add_conflicting_columns(with_fingerprints(documents(spark, texts))),
        similarity=similarity,
    )
    chains_by_class = {
        row["class_id"]: chains(texts[row["doc_id"]])
        for row in collect_rows(matches.members)
    }
    assert len(chains_by_class) == len(set(map(chains, texts)))
    jaccard_by_pair = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(chains_by_class.items(), 2)
    }
    links = rows_by_key(matches.links, "class_id", "other_id")
    assert {frozenset(pair): row["similarity"] for pair, row in links.items()} == {
        frozenset(pair): score
        for pair, score in jaccard_by_pair.items()
        if score >= similarity
    }


def test_length_pruning_has_no_false_negatives(spark):
    sizes_df = spark.createDataFrame(
        [(a, b) for a in range(1, 61) for b in range(1, 61)], "a long, b long"
    )
    left = sequence(lit(1), "a")
    right = sequence(lit(1), "b")
    assert sizes_df.where(
        is_near_duplicate(left, right) != (jaccard(left, right) >= 0.8)
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    long_text = " the ".join(random_text(seed, 3) for seed in range(50_000))
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, long_text, long_text],
            [*range(len(EDGE_CASE_TEXTS)), None, None],
        )
    )
    fingerprinted_df = with_fingerprints(docs_df.selectExpr("*", "1 AS signatures"))
    result = collect_rows(fingerprinted_df)
    assert (
        all(row["signatures"] for row in result)
        and result[0]["signatures"] == result[1]["signatures"]
    )
    assert result[-1] == result[-2] and len(result[-1]["signatures"]) == len(
        chains(long_text)
    )
    assert_conflicting_columns_preserved(result[0])
    assert not any(
        node in get_physical_plan(fingerprinted_df)
        for node in ("Python", "Arrow", "Pandas")
    )
    assert match_fingerprints(fingerprinted_df).members.count() == len(result)
    assert match_fingerprints(fingerprinted_df.limit(0)).links.isEmpty()
