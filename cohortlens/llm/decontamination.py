"""Benchmark decontamination using MinHash containment search.

An item's smallest shingle hashes are a uniform sample of its shingles, so the fraction of them found in a document
estimates the item's containment regardless of document length. Items are partitioned by size. Each partition keeps
as many min-hashes per item as its largest item may have missing shingles, plus a small margin. This guarantees no
false negatives while producing few false-positive candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from cohortlens.llm.batches import (
    broadcast_with_code,
    decoded,
    make_sliced_udf,
    utf8_bytes,
)
from cohortlens.llm.expressions import ROW_COLUMN, pack_row, unpack_row
from cohortlens.llm.lookups import join_lookup
from cohortlens.llm.words import Alphabet, Words, concat_ranges
from cohortlens.settings import IntSetting

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8

# Approximate amount of benchmark text per broadcast. Larger benchmarks are split into blocks and searched separately.
BENCHMARK_BLOCK_BYTES = IntSetting("spark.cohortlens.llm.benchmarkBytes", 32 << 20)

_EXTRA_MIN_HASHES = 3
_FILTER_BITS = 24
_SKETCH_TYPE = pa.struct(
    [("width", pa.int32()), ("size", pa.int64()), ("min_hashes", pa.list_(pa.int64()))]
)
_LEAKS_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Add ``leaks`` to ``docs``: the (item_id, containment) of each benchmark item in the text, sorted by item id.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. A document contains an item if it
    has at least the fraction ``containment`` of the item's distinct word shingles, verified on the words rather than
    their hashes. Words are lowercased runs of letters and digits. An item shorter than one shingle must match in
    full, and an item with no words never matches.

    Each input row produces one output row, including duplicates. Benchmark items are deduplicated, and null item ids
    are preserved. Null or empty text has no leaks. Other columns pass through, and an existing ``leaks`` column is
    replaced. Texts are never truncated. Empty input produces empty output, and an empty benchmark produces no leaks.

    The corpus is scanned once per benchmark block and is not shuffled if there is only one block.
    """
    if not 0 < containment <= 1 or shingle_words < 1:
        raise ValueError(
            "Containment must be above 0 and at most 1, and a shingle needs a word."
        )
    items_df = benchmark.select(
        col("item_id").cast("long"), utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES.of(docs.sparkSession))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    first_udf, *other_udfs = (
        _make_search_udf(items_df.filter(block_id == i), shingle_words, containment)
        for i in range(n_blocks)
    )

    packed_df, text_bytes = pack_row(docs), utf8_bytes(col(ROW_COLUMN)[text])
    if not other_udfs:
        return unpack_row(packed_df, {"leaks": sort_array(first_udf(text_bytes))})
    packed_df = packed_df.withColumn("digest", sha2(text_bytes, 256))
    hits_df = reduce(
        DataFrame.union,
        (
            packed_df.select("digest", explode(udf(text_bytes)).alias("leak"))
            for udf in other_udfs
        ),
    )
    leaks_df = hits_df.groupBy("digest").agg(
        collect_set("leak").alias("found"), count("*").alias("n_rows")
    )
    packed_df = join_lookup(
        packed_df, leaks_df, "digest", col(ROW_COLUMN).cast("string")
    )
    return unpack_row(
        packed_df,
        {
            "leaks": sort_array(
                concat(first_udf(text_bytes), coalesce("found", array()))
            )
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **kwargs: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_leaks`` reports no leaks."""
    leaks_df = find_leaks(pack_row(docs, text=col(text)), benchmark, **kwargs)
    return leaks_df.filter(F.size("leaks") == 0).select(f"{ROW_COLUMN}.*")


def _max_missing_shingles(size: np.ndarray | int, containment: float) -> np.ndarray:
    """Return the maximum number of an item's shingles a text can be missing and still meet ``containment``."""
    return np.floor(size * (1 - containment) + 1e-6).astype(np.int64)


def _partition_upper_bound(size: int) -> int:
    """Return the upper bound of an item's size partition: ``size`` rounded up to a power of two."""
    return 1 << (size - 1).bit_length()


def _compute_sketches(
    texts: list[str], alphabet: Alphabet, shingle_words: int, containment: float
) -> Iterator[tuple]:
    words = Words.of(texts, alphabet)
    widths = np.clip(np.diff(words.bounds), 1, shingle_words).tolist()
    hashes_by_width = {
        width: words.shingles(width).view(np.int64) for width in set(widths)
    }
    for start, end, width in zip(words.bounds, words.bounds[1:], widths):
        sorted_hashes = np.unique(hashes_by_width[width][start : end - width + 1])
        yield width, len(sorted_hashes), sorted_hashes[
            : _max_missing_shingles(
                _partition_upper_bound(len(sorted_hashes)), containment
            )
            + _EXTRA_MIN_HASHES
        ]


@dataclass(frozen=True)
class _SizePartition:
    """Inverted index from sorted min-hashes to items, for items of similar size."""

    fewest_shingles: int
    min_hashes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, sketches: pa.Table, item_indices: np.ndarray, containment: float
    ) -> "_SizePartition":
        sketches = sketches.take(item_indices)
        hashes = pc.list_flatten(sketches["min_hashes"]).to_numpy()
        items = np.repeat(
            item_indices, pc.list_value_length(sketches["min_hashes"]).to_numpy()
        )
        order = np.argsort(hashes)
        min_size = pc.min(sketches["size"]).as_py()
        return cls(
            min_size - _max_missing_shingles(min_size, containment),
            hashes[order],
            items[order],
        )

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of items that have any of the distinct ``hashes``, repeated once per matching hash."""
        starts, ends = (
            np.searchsorted(self.min_hashes, hashes, side) for side in ("left", "right")
        )
        return self.items[concat_ranges(starts, ends - starts)]


class _ContainmentIndex:
    """Containment search index over the items in one block whose shingles have ``width`` words."""

    def __init__(self, sketches: pa.Table, width: int, containment: float) -> None:
        self._width = width
        self._containment = containment
        self._ids = sketches["item_id"].combine_chunks()
        self._texts = sketches["text"].combine_chunks()
        sizes = sketches["size"].to_numpy()
        self._needed = pc.list_value_length(
            sketches["min_hashes"]
        ).to_numpy() - _max_missing_shingles(sizes, containment)
        upper_bounds = np.array(
            [_partition_upper_bound(size) for size in sizes.tolist()]
        )
        self._partitions = [
            _SizePartition.of(
                sketches, np.flatnonzero(upper_bounds == bound), containment
            )
            for bound in np.unique(upper_bounds)
        ]
        self._all_hashes = np.unique(
            np.concatenate([partition.min_hashes for partition in self._partitions])
        )
        self._filter = np.zeros(
            1 << min(_FILTER_BITS, len(self._all_hashes).bit_length() + 7), bool
        )
        self._filter[self._all_hashes & (len(self._filter) - 1)] = True

    def search(
        self, texts: list[str], words: Words, alphabet: Alphabet
    ) -> Iterator[tuple[int, int | None, float]]:
        """Yield (text index, item id, containment) for every item contained in one of the texts."""
        for text_index, hashes in self._min_hashes_in(words):
            n_shingles = (
                words.bounds[text_index + 1]
                - words.bounds[text_index]
                - self._width
                + 1
            )
            matches = [
                part.matches(hashes)
                for part in self._partitions
                if n_shingles >= part.fewest_shingles
            ]
            items, match_counts = np.unique(
                np.concatenate([np.zeros(0, np.int64), *matches]), return_counts=True
            )
            if len(candidates := items[match_counts >= self._needed[items]]):
                item_shingles = [
                    set(self._shingles(item, alphabet))
                    for item in decoded(self._texts.take(candidates))
                ]
                shared_shingles = (
                    set()
                    .union(*item_shingles)
                    .intersection(self._shingles(texts[text_index], alphabet))
                )
                for item_id, shingles in zip(
                    self._ids.take(candidates).to_pylist(), item_shingles
                ):
                    if (
                        containment := len(shingles & shared_shingles) / len(shingles)
                    ) >= self._containment:
                        yield text_index, item_id, containment

    def _min_hashes_in(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Return (text index, distinct matching hashes) for each text whose shingles match an indexed min-hash."""
        hashes = words.shingles(self._width).view(np.int64)
        positions = np.flatnonzero(
            self._filter[hashes & (len(self._filter) - 1)] & words.fits(self._width)
        )
        nearest_hashes = self._all_hashes.take(
            np.searchsorted(self._all_hashes, hashes[positions]), mode="clip"
        )
        positions = positions[nearest_hashes == hashes[positions]]
        text_indices, group_starts = np.unique(
            words.text_of(positions), return_index=True
        )
        return zip(
            text_indices.tolist(),
            map(np.unique, np.split(hashes[positions], group_starts[1:])),
        )

    def _shingles(self, text: str, alphabet: Alphabet) -> Iterator[tuple[str, ...]]:
        words = alphabet.words(text)
        return zip(*(islice(words, offset, None) for offset in range(self._width)))


def _make_search_udf(
    block_df: DataFrame, shingle_words: int, containment: float
) -> Callable[[Column], Column]:
    """Create a UDF that returns a text's leaks from one block of benchmark items."""
    alphabet = Alphabet()
    sketch_udf = make_sliced_udf(
        lambda texts: [
            *_compute_sketches(decoded(texts), alphabet, shingle_words, containment)
        ],
        _SKETCH_TYPE,
    )
    sketches = (
        block_df.withColumn("sketch", sketch_udf(col("text")))
        .select("item_id", "text", "sketch.*")
        .toArrow()
    )
    sketches = sketches.filter(pc.field("size") > 0)
    widths = pc.unique(sketches["width"]).to_pylist()
    indexes = [
        _ContainmentIndex(
            sketches.filter(pc.field("width") == width), width, containment
        )
        for width in widths
    ]
    broadcast_indexes = broadcast_with_code(block_df.sparkSession, indexes)

    def search_batch(values: pa.Array) -> list[list[tuple]]:
        texts = decoded(values)
        words = Words.of(texts, alphabet)
        leaks = [[] for _ in texts]
        for index in broadcast_indexes.value:
            for text_index, item_id, score in index.search(texts, words, alphabet):
                leaks[text_index].append((item_id, score))
        return leaks

    return make_sliced_udf(search_batch, _LEAKS_TYPE)
