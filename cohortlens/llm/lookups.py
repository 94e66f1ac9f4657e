"""Skew-aware joins between a large table and a lookup table with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from cohortlens.settings import BROADCAST_ROWS, IntSetting
from cohortlens.storage.workspace import materialize

# Keys with more rows than this are salted across multiple tasks.
MAX_GROUP_ROWS = IntSetting("spark.cohortlens.llm.groupRows", 2_000)

# Maximum size of a broadcast lookup table, measured in bytes of its rows cast to strings.
MAX_BROADCAST_BYTES = IntSetting("spark.cohortlens.llm.broadcastBytes", 16 << 20)

# Cap the salts per key, since one task creates all replicas of a lookup row. This many can still saturate a large cluster.
_MAX_REPLICATED_ROWS = 20_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str = "left"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, whose ``n_rows`` column holds each key's row count in ``df``.

    The lookup is broadcast if its measured size is within ``MAX_BROADCAST_BYTES``; otherwise ``join_shuffled`` is used.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)
    return join_shuffled(df, lookup_df, key, salt_by, how)


def join_shuffled(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Shuffle join with a checkpointed lookup of any size, salting hot keys by a hash of ``salt_by``."""
    hot_keys_df = find_hot_keys(lookup_df, key).withColumn(
        "salts", least("salts", lit(_MAX_REPLICATED_ROWS))
    )
    joined_df = add_salt(df, hot_keys_df, key, salt_by).join(
        replicate_for_salts(lookup_df, hot_keys_df, key), [key, "salt"], how
    )
    return joined_df.drop("salts", "salt")


def find_hot_keys(counts_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose ``n_rows`` exceeds ``MAX_GROUP_ROWS``, with the number of ``salts`` for each.

    Only the most frequent keys are returned, so the result can be broadcast. A key dropped by this cap accounts for
    at most two millionths of all rows.
    """
    max_rows = MAX_GROUP_ROWS.of(counts_df.sparkSession)
    top_keys_df = (
        counts_df.filter(col("n_rows") > max_rows)
        .orderBy(desc("n_rows"), key)
        .limit(BROADCAST_ROWS.default)
    )
    return materialize(
        top_keys_df.select(
            key, ceil(col("n_rows") / max_rows).cast("int").alias("salts")
        )
    )


def add_salt(
    df: DataFrame, hot_keys_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Add each row's ``salt`` and its key's salt count, ``salts`` (null for keys not in ``hot_keys_df``)."""
    df = df.join(broadcast(hot_keys_df), key, "left")
    return df.withColumn("salt", pmod(F.hash(salt_by), coalesce("salts", lit(1))))


def replicate_for_salts(df: DataFrame, hot_keys_df: DataFrame, key: str) -> DataFrame:
    """Replicate each row once for every ``salt`` that ``add_salt`` can assign to its key."""
    salts = explode(sequence(lit(0), coalesce("salts", lit(1)) - 1))
    return (
        df.join(broadcast(hot_keys_df), key, "left")
        .withColumn("salt", salts)
        .drop("salts")
    )
