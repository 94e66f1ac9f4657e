"""Jobs that each apply one operator to a table in a data directory and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cohortlens.llm import bpe
from cohortlens.llm.decontamination import find_leaks
from cohortlens.llm.expressions import to_hex64
from cohortlens.llm.html_extraction import extract_main_text
from cohortlens.llm.language import identify_language, train_language_model
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.secret_scan import PATTERN_RULES, find_secrets
from cohortlens.llm.simhash import find_near_duplicate_groups
from cohortlens.llm.suffix_dedup import remove_repeated_bytes
from cohortlens.session import limit_arrow_batch_size
from cohortlens.sources.inputs import read_table, repartition_if_small

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``extra_cols`` from the ``documents`` table."""
    limit_arrow_batch_size(spark)
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def read_vocabulary(
    spark: SparkSession, ranks_file: str | None = None
) -> dict[bytes, int]:
    """Load BPE ranks from ``ranks_file``, defaulting to the multilingual vocabulary in the local ``TOKENIZER_DIR``."""
    path = (
        ranks_file
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{VOCABULARY_FILE}"
    )
    return bpe.read_ranks(spark, path)


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed, and the number of lines dropped."""
    return drop_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).withColumn(
        "fingerprint", to_hex64("fingerprint")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each row in the ``pages`` table and its length in code points."""
    limit_arrow_batch_size(spark)
    extracted_df = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that fall in duplicated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = train_language_model(docs_df.filter(~col("held_out")))
    return identify_language(docs_df.drop("lang"), model).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those detected by pattern rules."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and maximum containment score."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return its token count and digests of the token IDs and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), read_vocabulary(spark, ranks_file)
    ).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
