"""Exact search that broadcasts the small side and scans the other side once.

Queries have the columns query_id and embedding. The base has neighbor_id, any payload, and embedding. The small
side is passed as an Arrow table, which the caller collects after checking its size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortlens.operators.ranks import top_n_per_group
from cohortlens.operators.search.kernel import (
    as_matrix,
    find_top_k,
    build_hit_table,
    rank_within_groups,
    normalize_rows,
)
from cohortlens.operators.search.matches import Matches

# Each scan task emits k rows per query, so this bounds the input to each query's final merge.
MAX_SCAN_TASKS = 32_768

# Target limit on the total rows a scan emits. The task count is reduced to meet it, but not below one per core.
MAX_SCAN_HITS = 1 << 22


def hit_schema(
    queries: StructType, base: StructType, ranked: bool = False
) -> StructType:
    """Build the hit schema: query_id, the base columns except embedding, distance and, if ``ranked``, hit_rank."""
    input_fields = [
        queries["query_id"],
        *(field for field in base if field.name != "embedding"),
    ]
    schema = StructType(
        [StructField(field.name, field.dataType) for field in input_fields]
    ).add("distance", DoubleType())
    return schema.add("hit_rank", IntegerType()) if ranked else schema


def keep_best(candidates: DataFrame, k: int, query_id: str = "query_id") -> DataFrame:
    """Merge partial search results into the top ``k`` hits per query, adding ``hit_rank``."""
    return top_n_per_group(
        candidates, [query_id], ["distance", "neighbor_id"], k, rank="hit_rank"
    )


def search_broadcast_queries(queries: pa.Table, base: DataFrame, k: int) -> DataFrame:
    """Broadcast the queries, find their top ``k`` hits in each partition of the base, and merge the results."""
    spark = base.sparkSession
    schema = hit_schema(from_arrow_schema(queries.schema), base.schema)
    if not queries.num_rows:
        return keep_best(spark.createDataFrame([], schema), k)
    broadcast_queries = spark.sparkContext.broadcast(
        (queries["query_id"].combine_chunks(), as_matrix(queries["embedding"]))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix = broadcast_queries.value
        matches = Matches(query_matrix, k)
        for batch in batches:
            matches.compare(pa.table(batch))
        for hits in matches.hits(query_ids):
            yield from hits.drop_columns("hit_rank").to_batches()

    n_tasks = max(
        MAX_SCAN_HITS // (queries.num_rows * k), spark.sparkContext.defaultParallelism
    )
    return keep_best(
        base.coalesce(min(n_tasks, MAX_SCAN_TASKS)).mapInArrow(scan_partition, schema),
        k,
    )


def search_broadcast_base(queries: DataFrame, base: pa.Table, k: int) -> DataFrame:
    """Broadcast the base. Each task computes the final top ``k`` hits for its queries, so no merge is needed."""
    spark = queries.sparkSession
    schema = hit_schema(queries.schema, from_arrow_schema(base.schema), ranked=True)
    if not base.num_rows:
        return spark.createDataFrame([], schema)
    sorted_base = base.sort_by("neighbor_id")
    broadcast_base = spark.sparkContext.broadcast(
        (sorted_base.drop_columns("embedding"), as_matrix(sorted_base["embedding"]))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbors, base_matrix = broadcast_base.value
        base_vectors = normalize_rows(base_matrix)
        for batch in batches:
            query_idx, neighbor_idx, distances = find_top_k(
                normalize_rows(as_matrix(batch["embedding"])), base_vectors, k
            )
            hits = build_hit_table(
                batch["query_id"].take(query_idx),
                neighbors.take(neighbor_idx),
                distances,
            )
            yield from hits.append_column(
                "hit_rank", pa.array(rank_within_groups(query_idx))
            ).to_batches()

    return queries.mapInArrow(search_partition, schema)
