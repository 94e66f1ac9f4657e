"""Tests for benchmark decontamination against a brute-force reference, using synthetic benchmark items."""

import re

import pytest

from cohortlens.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    drop_contaminated,
    find_leaks,
)
from cohortlens.llm.queries import benchmark_leaks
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

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_leaks(
    texts: list[str | None], items: list[str | None], containment: float = 0.8
) -> list[list[dict]]:
    def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    item_shingles = [
        next(
            filter(None, (get_shingles(item, width) for width in range(5, 0, -1))), None
        )
        for item in items
    ]
    leaks = []
    for text in texts:
        doc_shingles = set().union(
            *(get_shingles(text, width) for width in range(1, 6))
        )
        scores = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in enumerate(item_shingles)
            if shingles
        )
        leaks.append(
            [
                {"item_id": item_id, "containment": score}
                for item_id, score in scores
                if score >= containment
            ]
        )
    return leaks


@pytest.mark.parametrize(
    ("containment", "block_bytes"),
    [(0.8, 1 << 20), (0.8, 4_000), (0.5, 1 << 20), (1.0, 1 << 20)],
)
def test_find_leaks_matches_brute_force(spark, configure, containment, block_bytes):
    configure(BENCHMARK_BLOCK_BYTES, block_bytes)
    items = [
        random_text(size, size)
        for size in (1, 3, 5, 6, 9, 14, 20, 21, 36, 37, 54, 130, 700)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(1_000, 60_000)} {items[5].upper()}! {random_text(1_001, 500)}",
    ]
    for words in map(str.split, items):
        texts += [
            " ".join(words[: len(words) * tenths // 10]) for tenths in (5, 8, 9, 10)
        ]
        texts += [
            " ".join(
                [
                    *words[len(words) // 2 :],
                    random_text(2_000, 300),
                    *words[: len(words) // 2],
                ]
            )
        ]
        texts += [replace_words(" ".join(words), interval) for interval in (20, 30)] + [
            ",\n".join(words[2:])
        ]
    items += [None, "...", items[4]]
    benchmark_df = spark.createDataFrame(list(enumerate(items)) * 2, ITEMS_SCHEMA)
    result = rows_by_key(
        find_leaks(documents(spark, texts), benchmark_df, containment=containment),
        "doc_id",
    )
    assert [
        result[doc_id]["leaks"] for doc_id in range(len(texts))
    ] == brute_force_leaks(texts, items, containment)


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    item = random_text(0, 20)
    clean_text = random_text(1, 20)
    docs_df = documents(
        spark, [f"so {item}", clean_text, clean_text, None], [1, 2, 2, None]
    )
    docs_df = add_conflicting_columns(docs_df).selectExpr("*", "7 AS leaks")
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame([(None, item)], ITEMS_SCHEMA)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_rows(clean_df) == collect_rows(docs_df)[
        1:
    ] and "Exchange" not in get_physical_plan(clean_df)
    assert_conflicting_columns_preserved(
        collect_rows(find_leaks(docs_df, benchmark_df))[0]
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_benchmark_leaks_job_matches_brute_force(spark):
    docs, items = (
        read_input(get_sample_data_dir("sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    result = rows_by_key(
        benchmark_leaks(spark, get_sample_data_dir("sf0.01")), "doc_id"
    )
    expected = brute_force_leaks(
        [doc["text"] for doc in docs], [item["text"] for item in items]
    )
    for doc, leaks in zip(docs, expected):
        expected_item_ids = ",".join(
            str(items[leak["item_id"]]["item_id"]) for leak in leaks
        )
        assert (
            result[doc["doc_id"]]["contaminated"],
            result[doc["doc_id"]]["items"],
        ) == (bool(leaks), expected_item_ids)
    assert any(expected)
