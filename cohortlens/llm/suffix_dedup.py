"""Exact substring deduplication with sparse suffix arrays: remove every fixed-length byte window that repeats.

Minimizers avoid sorting every suffix in the corpus. Each window's anchor is its minimizer (the n-gram with the
smallest hash), so identical windows have the same anchor at the same offset. Consecutive windows that share an anchor
form a chunk. Chunks whose anchor occurs more than once are shuffled by anchor, and their suffixes at the anchor are
sorted both forward and backward. A window is a duplicate if and only if its chunk matches another chunk far enough in
both directions to cover it.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    pmod,
    struct,
    when,
    xxhash64,
)

from cohortlens.llm.batches import (
    slice_batches,
    get_bytes_and_offsets,
    utf8_bytes,
    rebatch_by_key,
)
from cohortlens.llm.checkpoints import checkpoint_and_release
from cohortlens.llm.expressions import row_key
from cohortlens.llm.lookups import MAX_GROUP_ROWS, join_shuffled
from cohortlens.llm.suffix_sort import HASH_BASE, Suffixes, byte_extensions
from cohortlens.llm.words import merge_spans, modular_powers

WINDOW_BYTES = 200

_BLOCK_BITS = 16
_CHUNK_BATCH_SIZE = 4096
# Sentinel ``lead`` value for a run that repeats with a short period. It is a known duplicate, so it skips the sort.
_PERIODIC_MARKER = -1

_CHUNK_SCHEMA = "anchor long, start int, end int, lead int"
_MATCH_SCHEMA = "start long, end long, repeats boolean, digest binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_bytes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (start, end) and the ``kept`` bytes for each row.

    A byte of the UTF-8 encoded text is removed if it is covered by a ``window``-byte substring that also occurs at
    another position, in the same or another text. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. ``kept`` is binary because a span may split a multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Each input row produces one output
    row; a duplicate row counts as a second occurrence. IDs may be null or duplicated. Other columns are ignored. Texts
    are never truncated, and empty input produces empty output.

    A hot anchor with too many chunks is salted and sorted in several partitions. The distinct windows from those
    partitions are then compared by their SHA-256 digest, truncated to 128 bits.
    """
    if not 1 <= window <= 1 << _BLOCK_BITS:
        raise ValueError(
            f"The window must have between 1 and {1 << _BLOCK_BITS} bytes."
        )
    texts = docs.select(
        row_key(col(doc_id), col(text)).alias("key"), utf8_bytes(text).alias("text")
    )
    key_schema = f"key {texts.schema['key'].dataType.simpleString()}"

    chunks = texts.mapInArrow(
        partial(_find_chunks, window=window), f"{key_schema}, {_CHUNK_SCHEMA}"
    )
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    n_salts = ceil(col("n_rows") / MAX_GROUP_ROWS.of(docs.sparkSession)).alias("parts")
    candidate_chunks = checkpoint_and_release(
        join_shuffled(
            chunks, checkpoint_and_release(shared_anchors), "anchor", col("key")
        )
        .groupBy("key")
        .agg(
            collect_set(struct("anchor", "start", "end", "lead", n_salts)).alias(
                "pieces"
            )
        )
    )

    salt = pmod(xxhash64("key", "start"), col("parts"))
    matches = (
        texts.join(candidate_chunks, "key")
        .mapInArrow(
            _extract_chunks, f"{key_schema}, {_CHUNK_SCHEMA}, parts long, bytes binary"
        )
        .withColumns({"anchor": xxhash64("anchor", salt), "is_split": col("parts") > 1})
        .drop("parts")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats, window=window), f"{key_schema}, {_MATCH_SCHEMA}"
        )
    )
    # These partitions stay small: only windows of salted anchors have a digest, and each is emitted once per salt.
    by_digest = Window.partitionBy("digest", when(col("digest").isNull(), col("key")))
    spans = (
        matches.withColumn("reports", count("digest").over(by_digest))
        .filter(col("repeats") | (col("reports") > 1))
        .groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    return (
        texts.join(spans, "key", "left")
        .mapInArrow(
            _remove_spans,
            f"{key_schema}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
        .select(col("key.id").alias("doc_id"), "n_bytes", "removed", "kept")
    )


def _find_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's anchor hash, its span in the text, and the anchor's offset within the chunk (``lead``)."""
    block_size = (1 << _BLOCK_BITS) + window - 1
    power_tables = modular_powers(HASH_BASE, block_size + 1)[1:], modular_powers(
        pow(HASH_BASE, -1, 1 << 64), block_size
    )
    for batch in slice_batches(batches, "text"):
        data, offsets = get_bytes_and_offsets(batch["text"])
        for block_start in range(0, len(data) - window + 1, 1 << _BLOCK_BITS):
            block, doc_offsets = (
                data[block_start : block_start + block_size],
                offsets - block_start,
            )
            hashes, anchors = _compute_minimizers(block, window, *power_tables)
            boundaries = np.concatenate(
                [
                    np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                    doc_offsets,
                    doc_offsets - window + 1,
                ]
            )
            boundaries = np.unique(boundaries.clip(0, len(anchors)))
            start, end = boundaries[:-1], boundaries[1:] + window - 1
            row_idx = np.searchsorted(doc_offsets, start, "right") - 1
            start, end, row_idx = (
                values[end <= doc_offsets[row_idx + 1]]
                for values in (start, end, row_idx)
            )
            if len(row_idx):
                anchor = anchors[start]
                keep_idx, start, end, lead = _merge_periodic_chunks(
                    block, hashes[anchor], anchor, start, end, doc_offsets[row_idx]
                )
                row_idx, doc_start = row_idx[keep_idx], doc_offsets[row_idx[keep_idx]]
                positions = [
                    values.astype(np.int32)
                    for values in (start - doc_start, end - doc_start, lead)
                ]
                columns = [
                    batch["key"].take(row_idx),
                    hashes[anchor[keep_idx]].view(np.int64),
                    *positions,
                ]
                yield pa.record_batch(
                    columns, names=["key", "anchor", "start", "end", "lead"]
                )


def _compute_minimizers(
    block: np.ndarray, window: int, powers: np.ndarray, inverse_powers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the n-gram hash at each position and the position of each window's leftmost minimizer."""
    # Shorter anchors give fewer, longer chunks with less overlap, but are more likely to recur by chance.
    ngram_size = (window + 4) // 5
    prefix_hashes = np.append(np.uint64(0), np.cumsum(block * powers[: len(block)]))
    hashes = (
        prefix_hashes[ngram_size:] - prefix_hashes[:-ngram_size]
    ) * inverse_powers[: len(block) - ngram_size + 1]
    position_mask = np.uint64((2 << _BLOCK_BITS) - 1)
    rolling_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return hashes, (rolling_min & position_mask).view(np.int64)


def _merge_periodic_chunks(
    block: np.ndarray,
    hashes: np.ndarray,
    anchor: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    doc_start: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge chunks that repeat the bytes just before them. Text like "ababab" would otherwise have a chunk per period.

    Return the indices of the remaining chunks, along with their start, end and lead.
    """
    period = np.diff(anchor, prepend=anchor[0])
    is_periodic = (
        (period > 0)
        & (hashes == np.roll(hashes, 1))
        & (start - period >= np.maximum(doc_start, 0))
    )
    is_periodic &= doc_start == np.roll(doc_start, 1)
    if is_periodic.any():
        length = (end - start)[is_periodic]
        is_periodic[is_periodic] = (
            byte_extensions(
                block, start[is_periodic], (start - period)[is_periodic], length
            )
            == length
        )
    keep_idx = np.flatnonzero(~(is_periodic & np.roll(is_periodic, 1)))
    lead = np.where(is_periodic, _PERIODIC_MARKER, anchor - start)[keep_idx]
    return (
        keep_idx,
        np.minimum.reduceat(start - period * is_periodic, keep_idx),
        np.maximum.reduceat(end, keep_idx),
        lead,
    )


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts, chunks = batch["text"].to_pylist(), pa.RecordBatch.from_struct_array(
            batch["pieces"].flatten()
        )
        parent_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(batch["pieces"])
        )
        for offset in range(0, len(parent_idx), _CHUNK_BATCH_SIZE):
            chunk_batch, row_idx = (
                chunks[offset : offset + _CHUNK_BATCH_SIZE],
                parent_idx[offset : offset + _CHUNK_BATCH_SIZE],
            )
            positions = zip(
                row_idx.tolist(),
                *(
                    chunk_batch[name].to_numpy().tolist()
                    for name in ("start", "end", "lead")
                ),
            )
            chunk_bytes = [
                b"" if lead == _PERIODIC_MARKER else texts[idx][start:end]
                for idx, start, end, lead in positions
            ]
            yield chunk_batch.add_column(
                0, "key", batch["key"].take(row_idx)
            ).append_column("bytes", pa.array(chunk_bytes, pa.binary()))


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's duplicate span, if any. For salted anchors, also yield each distinct window and its digest."""
    for chunks in rebatch_by_key(batches, "anchor", _CHUNK_BATCH_SIZE):
        is_periodic = pc.equal(chunks["lead"], _PERIODIC_MARKER)
        periodic_chunks = chunks.filter(is_periodic)
        chunks = chunks.filter(pc.invert(is_periodic))
        yield _build_match_batch(
            periodic_chunks["key"],
            periodic_chunks["start"].to_numpy(),
            periodic_chunks["end"].to_numpy(),
        )
        if not chunks.num_rows:
            continue
        anchor = chunks["start"].to_numpy() + chunks["lead"].to_numpy()
        is_duplicate, is_first = _classify_windows(chunks, window)
        match_idx = np.flatnonzero(is_duplicate.any(axis=0))
        min_offset = is_duplicate.argmax(axis=0)
        max_offset = len(is_duplicate) - 1 - is_duplicate[::-1].argmax(axis=0)
        yield _build_match_batch(
            chunks["key"].take(match_idx),
            (anchor - max_offset)[match_idx],
            (anchor - min_offset + window)[match_idx],
        )

        chunk_idx, offset = np.nonzero(
            (is_first & chunks["is_split"].to_numpy(zero_copy_only=False)).T
        )
        if len(chunk_idx):
            chunk_bytes, start_in_chunk = (
                chunks["bytes"].to_pylist(),
                chunks["lead"].to_numpy()[chunk_idx] - offset,
            )
            windows = (
                chunk_bytes[idx][start : start + window]
                for idx, start in zip(chunk_idx.tolist(), start_in_chunk.tolist())
            )
            digests, start = [
                hashlib.sha256(window_bytes).digest()[:16] for window_bytes in windows
            ], anchor[chunk_idx] - offset
            yield _build_match_batch(
                chunks["key"].take(chunk_idx),
                start,
                start + window,
                is_duplicate[offset, chunk_idx],
                digests,
            )


def _classify_windows(
    chunks: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of duplicate windows and of first occurrences, indexed by [offset before the anchor, chunk]."""
    data, chunk_offsets = get_bytes_and_offsets(chunks["bytes"])
    groups = chunks["anchor"].to_numpy()
    lead = chunks["lead"].to_numpy().astype(np.int64)
    anchor = chunk_offsets[:-1] + lead
    suffix_length = np.diff(chunk_offsets) - lead
    forward_order, forward_lcp = Suffixes(data, anchor, suffix_length, groups).sort()
    backward_order, backward_lcp = Suffixes(
        data[::-1].copy(), len(data) - anchor, lead, groups
    ).sort()
    backward_rank = np.argsort(backward_order)[forward_order]

    offsets = np.arange(lead.max() + 1)
    is_duplicate, is_first = np.zeros((2, len(offsets), len(lead)), bool)
    for offset in offsets:
        # Identical windows fall in the same LCP interval in both suffix arrays.
        window_ids = (
            np.cumsum(forward_lcp < window - offset) << 32
            | np.cumsum(backward_lcp < offset)[backward_rank]
        )
        order = np.argsort(window_ids, kind="stable")
        is_boundary = np.diff(window_ids[order], prepend=-1, append=-1) != 0
        (
            is_duplicate[offset, forward_order[order]],
            is_first[offset, forward_order[order]],
        ) = (~(is_boundary[:-1] & is_boundary[1:]), is_boundary[:-1])
    return is_duplicate, is_first & (offsets[:, None] <= lead) & (
        offsets[:, None] >= window - suffix_length
    )


def _build_match_batch(
    keys: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    is_duplicate: np.ndarray | bool = True,
    digests: list | None = None,
) -> pa.RecordBatch:
    digest_array = (
        pa.nulls(len(keys), pa.binary())
        if digests is None
        else pa.array(digests, pa.binary())
    )
    columns = [
        keys,
        start.astype(np.int64),
        end.astype(np.int64),
        np.full(len(keys), is_duplicate),
        digest_array,
    ]
    return pa.record_batch(columns, names=["key", "start", "end", "repeats", "digest"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        removed_spans, kept_bytes = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
            starts, ends = (
                merge_spans(*map(np.asarray, spans.values.flatten()))
                if spans.is_valid
                else ([], [])
            )
            removed_spans.append(list(zip(starts, ends)))
            kept_bytes.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        columns = [
            batch["key"],
            n_bytes,
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["key", "n_bytes", "removed", "kept"])
