"""Near-duplicate detection using SimHash fingerprints and multi-index hashing."""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    min_by,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cohortlens.functions.numbers import long_array
from cohortlens.llm.batches import make_sliced_udf, utf8_bytes
from cohortlens.llm.expressions import ROW_COLUMN, pack_row, row_key
from cohortlens.llm.lookups import join_lookup
from cohortlens.operators.graph import connected_components
from cohortlens.settings import IntSetting
from cohortlens.storage.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Buckets with more distinct fingerprints than this are not scanned; candidate neighbours are enumerated and looked up.
MAX_BUCKET_SCAN_SIZE = IntSetting("spark.cohortlens.llm.scannedBucket", 1_000)

_SEED = 42
_SEGMENT_BITS = 32
_MAX_SUPPORTED_DISTANCE = 3
_WORD_BATCH_SIZE = 1 << 18


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingle hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. The words of each shingle are joined with
    a space and hashed with XXH64 (seed 42); every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs a word.")
    simhash_udf = make_sliced_udf(
        lambda texts: [
            _compute_fingerprint(doc, shingle_words) for doc in texts.to_pylist()
        ],
        pa.int64(),
    )
    return simhash_udf(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in the group) for each input row.

    Groups are the connected components of the graph that links fingerprints within Hamming distance ``max_distance``.
    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows produce duplicate results.
    A row with a null ID can still connect other rows; a group with only null IDs has a null ``component_id``. Other
    columns are ignored. Texts are never truncated, tied bits resolve to 0, and empty input produces empty output.
    """
    grouped = _with_canonical_keys(docs, doc_id, text, shingle_words, max_distance)
    return grouped.select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the row with the smallest ID.

    Null IDs sort last, and ties are broken by row hash. All columns pass through unchanged, whatever their names.
    """
    grouped = _with_canonical_keys(docs, doc_id, text, shingle_words, max_distance)
    key_status = grouped.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("keeper").alias("keeper")
    )
    key_status = key_status.select(
        "key", "n_rows", (col("key") == col("keeper")).alias("stays")
    )
    key_status = materialize(key_status.filter(~col("stays") | (col("n_rows") > 1)))

    packed_rows = pack_row(docs, key=row_key(col(doc_id), col(text)))
    row_string = col(ROW_COLUMN).cast("string")
    deduplicated = join_lookup(
        packed_rows, key_status, "key", row_string, "left_anti"
    ).select(ROW_COLUMN)
    if not (tied_keys := key_status.filter("stays")).isEmpty():
        tied_rows = join_lookup(packed_rows, tied_keys, "key", row_string, "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key")
            .agg(min_by(ROW_COLUMN, xxhash64(row_string)).alias(ROW_COLUMN))
            .select(ROW_COLUMN)
        )
    return deduplicated.select(f"{ROW_COLUMN}.*")


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return every (fingerprint, other) pair within Hamming distance ``max_distance``, at least once.

    The input fingerprints must be distinct. Each 32-bit segment is indexed separately. By the pigeonhole principle,
    similar fingerprints are close in at least one segment, so it is enough to probe a Hamming ball of about half the
    distance in each index and verify the candidates.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits."
        )
    fingerprint = col("fingerprint")
    other = col("other")
    bucket = col("bucket")
    bucketed = fingerprints.select(
        explode(array(_bucket_key(fingerprint, 0), _bucket_key(fingerprint, 1))).alias(
            "bucket"
        ),
        fingerprint,
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("n_rows"))
    hot_buckets = materialize(
        bucket_sizes.filter(
            col("n_rows") > MAX_BUCKET_SCAN_SIZE.of(bucketed.sparkSession)
        )
    )
    # Represent each hot bucket by a single placeholder entry with a null fingerprint.
    entries = join_lookup(
        bucketed, hot_buckets, "bucket", fingerprint, "left_anti"
    ).select("bucket", fingerprint.alias("other"))
    entries = entries.unionByName(
        hot_buckets.select("bucket"), allowMissingColumns=True
    )

    segment = shiftright(bucket, _SEGMENT_BITS).cast("int")
    flip_masks = array(
        *(
            _hamming_ball_masks((max_distance - segment_idx) // 2)
            for segment_idx in (0, 1)
        )
    )
    probes = bucketed.withColumn("flips", explode(flip_masks[segment]))
    # Probe only from the higher bucket to the lower, so each pair of neighbouring buckets is compared once.
    target_bucket = bucket.bitwiseXOR(col("flips"))
    probes = probes.filter(target_bucket <= bucket).withColumn("bucket", target_bucket)
    is_match = (bit_count(fingerprint.bitwiseXOR(other)) <= max_distance) & (
        (col("flips") != 0) | (fingerprint > other)
    )
    matches = materialize(
        probes.join(entries, "bucket").filter(other.isNull() | is_match)
    )

    pairs = matches.filter(other.isNotNull()).select(fingerprint, other)
    if hot_buckets.isEmpty():
        return pairs
    flip_masks = array(
        *(
            _hamming_ball_masks(max_distance - n_flipped)
            for n_flipped in range(max_distance + 1)
        )
    )
    candidates = (
        matches.filter(other.isNull())
        .repartition(fingerprint)
        .withColumn("rest", explode(flip_masks[bit_count("flips")]))
    )
    xor_mask = _shift_to_segment(col("flips"), segment).bitwiseOR(
        _shift_to_segment(col("rest"), 1 - segment)
    )
    candidates = candidates.filter(xor_mask != 0).select(
        fingerprint, fingerprint.bitwiseXOR(xor_mask).alias("other")
    )
    return pairs.unionByName(
        candidates.join(
            fingerprints.select(fingerprint.alias("other")), "other", "left_semi"
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    remaining = text.lower()
    while words := remaining.split(maxsplit=_WORD_BATCH_SIZE + shingle_words):
        has_more = len(words) > _WORD_BATCH_SIZE + shingle_words
        words, remaining = (
            (words[:-1], b" ".join(words[-shingle_words:]))
            if has_more
            else (words, b"")
        )
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _bucket_key(fingerprint: Column, segment: int) -> Column:
    """Build a bucket key with the segment value in the low bits and the segment index in the high bits."""
    bits = shiftrightunsigned(fingerprint, segment * _SEGMENT_BITS).bitwiseAND(
        (1 << _SEGMENT_BITS) - 1
    )
    return bits.bitwiseOR(segment << _SEGMENT_BITS)


def _shift_to_segment(bits: Column, segment: Column) -> Column:
    return call_function("shiftleft", bits, segment * _SEGMENT_BITS)


def _hamming_ball_masks(radius: int) -> Column:
    """Return all segment-wide bitmasks with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), count)
    )
    return long_array(sum(1 << bit for bit in bits) for bits in bit_combinations)


def _with_canonical_keys(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and canonical key ``keeper`` (the smallest key in its group)."""
    key = row_key(col(doc_id), col(text))
    fingerprinted = materialize(
        docs.select(key.alias("key"), simhash(text, shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    edges = find_similar_fingerprint_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges, "fingerprint", "other")

    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("n_rows")
    )
    canonical_keys = join_lookup(
        members, groups.filter(col("n_rows") > 1), "root", col("fingerprint"), "inner"
    )
    canonical_keys = canonical_keys.select(
        "fingerprint", "keeper", col("copies").alias("n_rows")
    )
    return join_lookup(
        fingerprinted, canonical_keys, "fingerprint", col("key")
    ).withColumn("keeper", coalesce("keeper", "key"))
