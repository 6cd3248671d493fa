"""Label selection, fold assignment and bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**40


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `n_folds` equals `fold`; false for null ids."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def select_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the distinct (`id`, `label`) pairs with a non-null id and a label of 0 or 1."""
    normalized_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    return normalized_df.filter("id IS NOT NULL AND label IN (0, 1)").distinct()


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int, seed: int) -> DataFrame:
    """Sample the `max_rows` lowest-hash rows of the `n_rows` in `df`, independent of partitioning.

    Rows whose hash is well above the expected cutoff are filtered out first, so that each task does
    not send its own `max_rows` candidates.
    """
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE))
    hash_threshold = _HASH_RANGE * (2 * max_rows + 100) / max(n_rows, 1)
    return (
        df.filter(row_hash < hash_threshold)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
