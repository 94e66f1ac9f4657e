"""Top-k nearest-neighbour joins by cosine distance.

All joins skip rows with an invalid ``embedding``, round distances to nine decimals and break ties by the
smaller neighbour id. They return the query's id column, ``hit_rank`` (1-based), ``neighbor_id``, ``distance``
and any ``payload`` columns of the neighbour. The cross join is never materialized: tasks multiply blocks of
vectors and emit only each query's top matches.
"""

from cohortlens.operators.search.broadcast import keep_best
from cohortlens.operators.search.joins import (
    ApproximateIndex,
    drop_self_matches,
    nearest,
    nearest_others,
    update_nearest,
)

__all__ = [
    "ApproximateIndex",
    "drop_self_matches",
    "keep_best",
    "nearest",
    "nearest_others",
    "update_nearest",
]
