"""Deterministic sampling by hashing an id and a seed, independent of row order, partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, floor, lit, md5, substring

from cohortlens.clinical import SEED

TEST_FRACTION = 0.2


def random_sort_key(key: Column, seed: int = SEED) -> Column:
    """Return a reproducible pseudo-random sort key: the hex MD5 of ``<id>|<seed>``."""
    return md5(concat(key.cast("string"), lit(f"|{seed}")))


def hash_uniform(key: Column, salt: str, seed: int = SEED) -> Column:
    """Hash each id to a uniform value in [0, 1). Different salts give independent values."""
    digest = random_sort_key(concat(key.cast("string"), lit(f"|{salt}")), seed)
    return conv(substring(digest, 1, 12), 16, 10).cast("double") / float(16**12)


def in_test_set(key: Column, share: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return whether an id is in the test set. The assignment is stable when other patients are added or removed."""
    return hash_uniform(key, "split", seed) < share


def assign_fold(key: Column, n_folds: int, seed: int = SEED) -> Column:
    """Assign each id to a 0-based cross-validation fold."""
    return floor(hash_uniform(key, "fold", seed) * n_folds).cast("int")
