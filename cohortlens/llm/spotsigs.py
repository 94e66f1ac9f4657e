"""SpotSigs document fingerprinting, implemented with built-in DataFrame functions only.

Stopwords are frequent in prose and rare in navigation menus and ads. A spot signature is a stopword plus the content
words that follow it, so a fingerprint reflects a document's main content rather than its boilerplate.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.expressions import let
from cohortlens.llm.lookups import (
    find_hot_keys,
    join_lookup,
    replicate_for_salts,
    add_salt,
)
from cohortlens.storage.workspace import materialize

# Articles, prepositions, conjunctions, pronouns and auxiliary verbs in four languages.
_ENGLISH_STOPWORDS = "a an and are as at be by can for from had has have in is it of on or that the this to was were will with"
_FRENCH_STOPWORDS = "au avec ce dans de des du en est et il la le les par pas pour que qui sont sur un une"
_GERMAN_STOPWORDS = "als auf das dem den der des die ein eine für hat im in ist mit nicht sich sind und von war zu"
_SPANISH_STOPWORDS = (
    "al con de del el en es la las lo los no para por que se son su un una y"
)
STOPWORDS = frozenset(
    f"{_ENGLISH_STOPWORDS} {_FRENCH_STOPWORDS} {_GERMAN_STOPWORDS} {_SPANISH_STOPWORDS}".split()
)

CHAIN_LENGTH = 2
SPOT_DISTANCE = 1
SIMILARITY_THRESHOLD = 0.8


def spot_signatures(
    text: Column | str,
    stopwords: Collection[str] = STOPWORDS,
    chain_length: int = CHAIN_LENGTH,
    spot_distance: int = SPOT_DISTANCE,
) -> Column:
    """Compute a text's fingerprint: a sorted, non-empty array of its distinct 64-bit signature hashes.

    Words are lowercased runs of letters and digits. A signature is a stopword plus every ``spot_distance``-th content
    word after it, up to ``chain_length`` words. If this yields no signatures (e.g. for an unsupported language), a
    chain is started at every word instead. A text without words is hashed as a single signature, and null is treated
    as empty.
    """
    if chain_length < 1 or spot_distance < 1:
        raise ValueError("Chain length and spot distance must be at least 1.")
    text, sorted_stopwords = coalesce(text, lit("")), sorted(stopwords)
    offsets = range(spot_distance - 1, chain_length * spot_distance, spot_distance)

    def hash_chain(anchor: Column, chain_words: Column, start: Column) -> Column:
        return xxhash64(
            anchor, *(get(chain_words, start + offset) for offset in offsets)
        )

    def build_stopword_signatures(words: Column, content_words: Column) -> Column:
        anchors = array_compact(
            transform(words, lambda word, pos: when(word.isin(sorted_stopwords), pos))
        )
        # The anchor at index idx is preceded by pos - idx content words.
        valid_anchors = F.filter(
            anchors, lambda pos, idx: pos - idx + offsets[0] < F.size(content_words)
        )
        return transform(
            valid_anchors,
            lambda pos, idx: hash_chain(words[pos], content_words, pos - idx),
        )

    def build_signatures(words: Column) -> Column:
        per_word_signatures = transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        fallback = when(F.size(words) > 0, per_word_signatures).otherwise(
            array(xxhash64(text))
        )
        stopword_signatures = let(
            F.filter(words, lambda word: ~word.isin(sorted_stopwords)),
            lambda content_words: build_stopword_signatures(words, content_words),
        )
        return let(
            stopword_signatures,
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(fallback),
        )

    all_words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(let(all_words, build_signatures)))


def with_fingerprints(
    docs: DataFrame, text: str = "text", output: str = "signatures", **options: object
) -> DataFrame:
    """Add the ``spot_signatures`` of ``text`` as column ``output``, overwriting any existing column of that name.

    Each text is processed in full and independently, so identical texts and duplicate rows get identical fingerprints.
    Null is treated as empty, other columns are preserved, and empty input produces empty output.
    """
    return docs.withColumn(output, spot_signatures(text, **options))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints."""
    return let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )


def length_partition(size: Column, similarity: float = SIMILARITY_THRESHOLD) -> Column:
    """Map a fingerprint size to its length partition. Similar fingerprints fall in the same or adjacent partitions."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    return floor(log(size) / (1e-6 - math.log(similarity)))


def is_near_duplicate(
    left: Column, right: Column, similarity: float = SIMILARITY_THRESHOLD
) -> Column:
    """Check whether ``jaccard`` is at least ``similarity``, skipping pairs ruled out by the length filter."""
    partition_diff = length_partition(F.size(left), similarity) - length_partition(
        F.size(right), similarity
    )
    return when(
        F.abs(partition_diff) <= 1, jaccard(left, right) >= similarity
    ).otherwise(False)


@dataclass(frozen=True)
class NearDuplicates:
    """Result of near-duplicate matching.

    ``members`` (doc_id, class_id) assigns documents with identical fingerprints to one class, keyed by the fingerprint
    digest. ``links`` (class_id, other_id, similarity) has one row per pair of similar classes.
    """

    members: DataFrame
    links: DataFrame


def match_fingerprints(
    docs: DataFrame,
    doc_id: str = "doc_id",
    signatures: str = "signatures",
    similarity: float = SIMILARITY_THRESHOLD,
) -> NearDuplicates:
    """Find all near duplicates in the output of ``with_fingerprints``, with no false negatives.

    Two classes are compared only if they are in the same or adjacent length partitions and share one of their rarest
    signatures. Every row appears in ``members``, even if its ID is null or duplicated. Other columns are ignored.
    """
    class_id = md5(col(signatures).cast("string")).alias("class_id")
    doc_classes = materialize(
        docs.select(
            col(doc_id).alias("doc_id"), class_id, col(signatures).alias("signatures")
        )
    )
    classes = materialize(doc_classes.drop("doc_id").dropDuplicates(["class_id"]))
    candidate_pairs = materialize(_find_candidate_pairs(classes, similarity))
    enriched_pairs = candidate_pairs
    for join_key, other_key, signatures_col in (
        ("class_id", "other_id", "own"),
        ("other_id", "class_id", "other"),
    ):
        lookup = (
            candidate_pairs.groupBy(join_key)
            .agg(count("*").alias("n_rows"))
            .join(classes.toDF(join_key, signatures_col), join_key)
        )
        enriched_pairs = join_lookup(
            enriched_pairs, lookup, join_key, col(other_key), "inner"
        ).drop("n_rows")
    scored_pairs = enriched_pairs.select(
        "class_id", "other_id", jaccard(col("own"), col("other")).alias("similarity")
    )
    return NearDuplicates(
        doc_classes.select("doc_id", "class_id"),
        scored_pairs.filter(col("similarity") >= similarity),
    )


def _find_candidate_pairs(classes: DataFrame, similarity: float) -> DataFrame:
    """Generate candidate pairs by prefix filtering.

    Similar sets must share one of their rarest signatures, because the rest are too few to reach the threshold.
    """
    size = col("size")
    rank = col("rank")
    partition = length_partition(col("size"), similarity)
    classes_with_size = classes.withColumn("size", F.size("signatures"))
    postings = classes_with_size.select(
        "class_id", "size", explode("signatures").alias("signature")
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    frequency_window = Window.partitionBy("class_id").orderBy(
        desc("n_rows"), "signature"
    )
    prefix_index = materialize(
        join_lookup(postings, shared_signatures, "signature", col("class_id"), "inner")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(rank >= size * similarity - 1e-6)
        .select(
            "class_id",
            "size",
            "rank",
            "signature",
            xxhash64("signature", partition).alias("bucket"),
        )
    )
    hot_keys = find_hot_keys(
        prefix_index.groupBy("bucket").agg(count("*").alias("n_rows")), "bucket"
    )
    probe_buckets = array(col("bucket"), xxhash64("signature", partition + 1))
    probes = prefix_index.select(
        explode(probe_buckets).alias("bucket"),
        struct("size", "class_id", "rank").alias("shorter"),
    )
    shorter = col("shorter")
    # Positional filter: the rank of the rarest shared signature in each set is an upper bound on their overlap.
    max_overlap = least(rank, shorter["rank"])
    return (
        add_salt(prefix_index, hot_keys, "bucket", col("class_id"))
        .join(replicate_for_salts(probes, hot_keys, "bucket"), ["bucket", "salt"])
        .filter(shorter < struct("size", "class_id", "rank"))
        .filter(max_overlap / (size + shorter["size"] - max_overlap) >= similarity)
        .select("class_id", shorter["class_id"].alias("other_id"))
        .distinct()
    )
