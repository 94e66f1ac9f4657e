"""Extract the main text of web pages using per-host template detection.

Markup identifies much of the boilerplate, even when its text varies between pages, as with ads. The rest is
detected by repetition: the token streams of a host's pages are concatenated, a suffix array finds the phrases
shared by many distinct pages, and blocks covered by those phrases are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortlens.llm.batches import slice_batches, decoded, utf8_bytes
from cohortlens.llm.checkpoints import checkpoint_and_release
from cohortlens.llm.html_blocks import Block, ContentZone, extract_content_blocks
from cohortlens.llm.lookups import join_lookup
from cohortlens.settings import IntSetting
from cohortlens.storage.workspace import materialize

# Target bytes of HTML per shard (one suffix array), exceeded if a shard would have too few pages to detect repetition.
SHARD_BYTES = IntSetting("spark.cohortlens.llm.shardBytes", 512 << 10)
MIN_SHARD_PAGES = 32

_DEDUP_CACHE_PAGES = 100_000
_MIN_PROSE_WORDS = 40


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a repeated block as boilerplate.

    Frequent phrases of ``phrase_tokens`` tokens must cover at least ``coverage`` of the block's words. A phrase is
    frequent if it occurs on at least ``share`` of the host's distinct pages and on at least two pages (three if the
    block is long prose). Article blocks use ``article_share`` and ``article_pages`` to preserve republished stories.
    """

    phrase_tokens: int = 6
    coverage: float = 0.8
    share: float = 0.5
    article_share: float = 0.8
    article_pages: int = 5

    @property
    def least_share(self) -> float:
        """The minimum fraction of pages on which a phrase must occur to affect any block."""
        return min(self.share, self.article_share)

    def pages_needed(self, block: Block, host_pages: int) -> float:
        """Return the minimum page count for a phrase to be treated as boilerplate in this block."""
        if block.zone == ContentZone.ARTICLE:
            return max(self.article_pages, self.article_share * host_pages)
        return max(
            2 if block.text.count(" ") < _MIN_PROSE_WORDS else 3,
            self.share * host_pages,
        )


def extract_main_text(
    pages_df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    rule: TemplateRule = TemplateRule(),
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, and ``n_template_blocks`` removed for repetition.

    Character references are decoded, whitespace within a block is collapsed, and the remaining blocks are joined
    with spaces in document order.

    Null or empty HTML yields an empty string. Only markup-based filtering applies if the URL is null or has no host,
    or if the host has a single page. Each input row produces one output row. Pages with identical content are counted
    once, so duplicates are not mistaken for a template. IDs are passed through and other columns are ignored. Pages
    are never truncated, and empty input yields an empty result.

    Large hosts are sharded. A phrase that is frequent on a host is frequent in at least one shard, and candidates
    are recounted across all pages, so the result is independent of sharding.
    """
    passthrough_cols = col(id_col).alias("page_id"), col(url_col).alias("url")
    schema = (
        StructType(pages_df.select(*passthrough_cols).schema.fields)
        .add("text", "string")
        .add("n_template_blocks", "long")
    )
    pages_df = pages_df.select(
        *passthrough_cols,
        _extract_host(url_col).alias("host"),
        utf8_bytes(html_col).alias("html"),
    )
    sizes_df = pages_df.groupBy("host").agg(
        F.count("*").alias("n_rows"), F.sum(length("html") + 1).alias("bytes")
    )
    sizes_df = materialize(sizes_df.filter(col("n_rows") > 1))
    html_df = pages_df.select("host", "html").filter(col("host") != "")
    templates_df = _count_phrases(
        html_df,
        _find_candidate_phrases(html_df, sizes_df, rule).join(sizes_df, "host"),
        rule,
    )

    pages_df = join_lookup(
        pages_df,
        sizes_df.join(templates_df, "host", "left"),
        "host",
        struct("page_id", "url"),
    )
    return pages_df.mapInArrow(partial(_extract_text_batches, rule=rule), schema)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, breaking ties by position.

    Return the suffix array and each entry's interval ID, which is shared by suffixes with the same first ``depth`` tokens.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while step := min(prefix_length, depth - prefix_length):
        next_ranks = np.pad(ranks + 1, (0, step))[step:]
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
        prefix_length = prefix_length + step
    entries = np.sort(ranks << 32 | np.arange(len(ranks)))
    return entries & 0xFFFFFFFF, entries >> 32


def find_repeated_phrases(
    streams: list[str], phrase_length: int, min_pages: float
) -> dict[str, int]:
    """Return the stream count of each token n-gram found in at least ``min_pages`` streams, excluding tag-only n-grams."""
    token_lists = pc.split_pattern(pa.array(streams, pa.large_string()), " ")
    encoded = token_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(token_lists).to_numpy()
    suffixes, intervals = build_suffix_array(encoded.indices.to_numpy(), phrase_length)
    page_indices = np.repeat(np.arange(len(lengths)), lengths)[suffixes]
    within_page = suffixes + phrase_length <= np.cumsum(lengths)[page_indices]
    suffixes, intervals, page_indices = (
        suffixes[within_page],
        intervals[within_page],
        page_indices[within_page],
    )

    is_first = np.diff(intervals, prepend=-1) != 0
    n_pages = np.bincount(
        intervals[is_first | (np.diff(page_indices, prepend=-1) != 0)]
    )[intervals]
    is_frequent = is_first & (n_pages >= min_pages)
    phrases = (
        encoded[start : start + phrase_length].to_pylist()
        for start in suffixes[is_frequent]
    )
    phrase_counts = zip(phrases, n_pages[is_frequent].tolist())
    return {
        " ".join(phrase): count
        for phrase, count in phrase_counts
        if any(token[0] + token[-1] != "<>" for token in phrase)
    }


def _extract_host(url_col: str) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return lower(regexp_extract(coalesce(url_col, lit("")), pattern, 1))


def _tokens(blocks: list[Block]) -> str:
    """Serialize the blocks' tags and words as a space-separated token stream."""
    return " ".join(part for block in blocks for part in (*block.tags, block.text))


def _iter_phrases(stream: str, phrase_length: int) -> Iterator[str]:
    tokens = stream.split(" ")
    return map(" ".join, zip(*(tokens[offset:] for offset in range(phrase_length))))


def _tokenize_unseen_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with a token ``stream`` column, dropping empty pages and duplicates of recently seen pages."""
    seen = set()
    for batch in slice_batches(batches, "html"):
        if len(seen) > _DEDUP_CACHE_PAGES:
            seen.clear()
        streams = []
        for host, html in zip(batch["host"].to_pylist(), decoded(batch["html"])):
            stream = _tokens(extract_content_blocks(html))
            digest = xxhash.xxh3_128_digest(f"{host} {stream}".encode())
            streams.append(stream if stream and digest not in seen else None)
            seen.add(digest)
        yield batch.drop_columns("html").append_column(
            "stream", pa.array(streams, pa.string())
        ).drop_null()


def _find_candidate_phrases(
    html_df: DataFrame, sizes_df: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return each host's ``candidates``: all phrases that could reach the rule's page frequency threshold.

    Each shard emits the phrases that reach half the threshold on its own pages. A phrase's unreported occurrences
    then total less than half the host's threshold, so its reported counts must make up the other half. This also
    bounds the size of the candidate list.
    """

    def count_shard_phrases(shard: pa.Table) -> pa.Table:
        streams = pc.unique(shard["stream"]).to_pylist()
        min_pages = rule.least_share / 2 * len(streams)
        if shard["shards"][0].as_py() == 1:
            min_pages = max(2 * min_pages, 2)
        # The empty phrase is a sentinel that carries the shard's page count.
        counts = {
            "": len(streams),
            **find_repeated_phrases(streams, rule.phrase_tokens, min_pages),
        }
        hosts = pa.repeat(shard["host"][0], len(counts))
        return pa.table(
            {"host": hosts, "phrase": list(counts), "n_pages": list(counts.values())}
        )

    shards_by_size = ceil(col("bytes") / SHARD_BYTES.of(html_df.sparkSession))
    shards_df = sizes_df.withColumn(
        "shards", least(shards_by_size, ceil(col("n_rows") / MIN_SHARD_PAGES))
    )
    phrase_counts_df = checkpoint_and_release(
        join_lookup(html_df, shards_df, "host", spark_partition_id(), "inner")
        .select("host", "shards", "html")
        .mapInArrow(_tokenize_unseen_pages, "host string, shards long, stream string")
        .withColumn("shard", pmod(xxhash64("stream"), col("shards")))
        .groupBy("host", "shard")
        .applyInArrow(count_shard_phrases, "host string, phrase string, n_pages long")
        .groupBy("host", "phrase")
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    totals_df = phrase_counts_df.groupBy("host").agg(
        F.max("n_pages").alias("host_pages"), F.count("*").alias("n_rows")
    )
    return (
        join_lookup(
            phrase_counts_df.filter(col("phrase") != ""),
            totals_df,
            "host",
            col("phrase"),
            "inner",
        )
        .filter(col("n_pages") >= col("host_pages") * rule.least_share / 2)
        .groupBy("host")
        .agg(collect_list("phrase").alias("candidates"))
    )


def _count_phrases(
    html_df: DataFrame, candidates_df: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return each host's distinct page count (``host_pages``) and frequent phrases with page counts (``template``)."""

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _tokenize_unseen_pages(batches):
            streams, candidate_sets = batch["stream"].to_pylist(), (
                set(phrases.as_py()) for phrases in batch["candidates"]
            )
            matches = [
                [*phrases.intersection(_iter_phrases(s, rule.phrase_tokens))]
                for s, phrases in zip(streams, candidate_sets)
            ]
            digests = pa.array(
                [xxhash.xxh3_128_digest(stream.encode()) for stream in streams],
                pa.binary(),
            )
            columns = [batch["host"], digests, pa.array(matches, pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=["host", "digest", "phrases"])

    distinct_pages_df = materialize(
        join_lookup(html_df, candidates_df, "host", spark_partition_id(), "inner")
        .mapInArrow(
            match_candidates, "host string, digest binary, phrases array<string>"
        )
        .dropDuplicates(["host", "digest"])
    )
    totals_df = distinct_pages_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        distinct_pages_df.select("host", explode("phrases").alias("phrase"))
        .groupBy("host", "phrase")
        .agg(F.count("*").alias("n_pages"))
        .join(totals_df, "host")
        .filter(col("n_pages") >= col("host_pages") * rule.least_share)
        .groupBy("host", "host_pages")
        .agg(collect_list(struct("phrase", "n_pages")).alias("template"))
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], rule: TemplateRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts, n_removed = [], []
        for html, template, host_pages in zip(
            decoded(batch["html"]), batch["template"], batch["host_pages"].to_pylist()
        ):
            content_blocks = blocks = extract_content_blocks(html)
            if template.is_valid:
                phrase_counts = dict(
                    zip(*(field.to_pylist() for field in template.values.flatten()))
                )
                content_blocks = list(
                    _drop_template_blocks(blocks, phrase_counts, host_pages, rule)
                )
            texts.append(" ".join(block.text for block in content_blocks))
            n_removed.append(len(blocks) - len(content_blocks))
        columns = [
            batch["page_id"],
            batch["url"],
            pa.array(texts, pa.string()),
            pa.array(n_removed, pa.int64()),
        ]
        yield pa.record_batch(
            columns, names=["page_id", "url", "text", "n_template_blocks"]
        )


def _drop_template_blocks(
    blocks: list[Block],
    phrase_counts: dict[str, int],
    host_pages: int,
    rule: TemplateRule,
) -> Iterator[Block]:
    stream = _tokens(blocks)
    start_counts = np.array(
        [
            phrase_counts.get(phrase, 0)
            for phrase in _iter_phrases(stream, rule.phrase_tokens)
        ],
        np.int64,
    )
    # For each token, the highest page count of any phrase that covers it.
    max_counts = np.zeros(stream.count(" ") + 1, np.int64)
    for offset in range(rule.phrase_tokens):
        window = max_counts[offset : offset + len(start_counts)]
        np.maximum(window, start_counts, out=window)
    end = 0
    for block in blocks:
        start = end + len(block.tags)
        end = start + block.text.count(" ") + 1
        if (
            np.mean(max_counts[start:end] >= rule.pages_needed(block, host_pages))
            < rule.coverage
        ):
            yield block
