"""Graph algorithms over edges between patients."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, lit

from cohortlens.operators.joins import SaltedDataFrame, salted_join
from cohortlens.settings import ROWS_PER_TASK
from cohortlens.storage.workspace import materialize

PROPAGATION_STEPS = 10
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for every non-root node in ``edges``, where the root is the smallest id in its component.

    Edges are rewritten as pointers from a node to a smaller id in its component until every node points directly
    at its root. Each iteration runs union-find within each partition and then applies pointer jumping, so the
    number of iterations is logarithmic in the length of the longest path.
    """
    rows_per_task = ROWS_PER_TASK.of(edges.sparkSession)
    pointers = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )

    def merge_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return itertools.chain.from_iterable(
            _merge_pointers([batch]) for batch in batches
        )

    pointers = materialize(pointers.mapInArrow(merge_each_batch, pointers.schema))
    while _has_unconverged_node(pointers):
        num_partitions = math.ceil(pointers.count() / rows_per_task)
        partitioned_df = pointers.distinct().repartition(num_partitions, "node")
        merged = materialize(
            partitioned_df.mapInArrow(_merge_pointers, pointers.schema)
        )
        parents = merged.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("next_root")
        )
        with_grandparents = salted_join(merged, parents, ["root"], "left")
        pointers = materialize(
            with_grandparents.select(
                "node", coalesce("next_root", "root").alias("root")
            )
        )
    return pointers


def propagate_labels(
    edges: DataFrame, initial_score: float, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Set each unlabelled patient's score to the mean score of its neighbours, for ``steps`` iterations.

    ``edges`` has patient_id (unlabelled), neighbor_id and the neighbour's ``label``, which is null if unlabelled.
    Labelled neighbours are clamped to their label; the others start at ``initial_score``. Returns patient_id,
    spread_score and labelled_neighbors.
    """
    edges = materialize(edges.select("patient_id", "neighbor_id", "label"))
    # Contributions from labelled neighbours are constant, so only edges between unlabelled patients are iterated.
    patients = materialize(
        edges.groupBy("patient_id").agg(
            coalesce(F.sum("label"), lit(0)).cast("double").alias("received"),
            count("*").alias("degree"),
            count("label").cast("int").alias("labelled_neighbors"),
        )
    )
    unlabelled_edges = SaltedDataFrame(
        materialize(edges.filter(col("label").isNull())), ["neighbor_id"]
    )

    scores = patients.withColumn("spread_score", lit(initial_score))
    for step in range(1, steps + 1):
        neighbor_scores = scores.select(
            col("patient_id").alias("neighbor_id"),
            col("spread_score").alias("received"),
        )
        messages = unlabelled_edges.join(neighbor_scores).select(
            "patient_id", "received"
        )
        scores = (
            patients.unionByName(messages, allowMissingColumns=True)
            .groupBy("patient_id")
            .agg(
                (F.sum("received") / F.max("degree")).alias("spread_score"),
                F.max("labelled_neighbors").alias("labelled_neighbors"),
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = materialize(scores)
    return scores.select("patient_id", "spread_score", "labelled_neighbors")


def _has_unconverged_node(pointers: DataFrame) -> bool:
    """Return whether any node has multiple outgoing pointers, or both an outgoing and an incoming pointer."""
    endpoints = pointers.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count_if(col("end") == "node").alias("outgoing"), count("*").alias("all")
    )
    return not degrees.filter((col("outgoing") > 0) & (col("all") > 1)).isEmpty()


def _merge_pointers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over ``batches`` and point each non-root node at the smallest id in its local component."""
    batches = list(batches)
    if not batches:
        return
    pointers = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(pointers["node"].chunks + pointers["root"].chunks)
    ids = endpoints.unique().sort()
    nodes, roots = pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)

    parents = np.arange(len(ids))
    while (parents[nodes] != parents[roots]).any():
        src_roots = parents[nodes]
        dst_roots = parents[roots]
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    non_roots = np.flatnonzero(parents != np.arange(len(ids)))
    yield pa.record_batch(
        {"node": ids.take(non_roots), "root": ids.take(parents[non_roots])}
    )
