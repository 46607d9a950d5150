"""Join helpers for skewed or nullable keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.scaling.frequent import frequent_values
from marketloom.session import shuffle_partitions

# This many sketch counters per shuffle partition limits the count error to a quarter of an average partition.
COUNTERS_PER_PARTITION = 12
MIN_COUNTERS, MAX_COUNTERS = 2_000, 1_000_000
MIN_HOT_ROWS = 5_000
# Salt buckets are this many times smaller than an average partition, so that hashing distributes them evenly.
SALTS_PER_SHARE = 16


@dataclass(frozen=True)
class HotKeys:
    """Skewed join key values whose row counts exceed the average shuffle partition size.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. A side
    that was just aggregated by the join key does not, so such joins are salted here instead.
    """

    key: str
    salts_by_hash: dict[int, int]

    @classmethod
    def find(cls, fact_df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys in one scan with a sketch sized by partition count. Misses affect only performance."""
        n_partitions = shuffle_partitions(fact_df.sparkSession)
        rows_per_partition = f"(n_rows / {n_partitions})"
        n_counters = min(
            max(COUNTERS_PER_PARTITION * n_partitions, MIN_COUNTERS), MAX_COUNTERS
        )
        hot_keys_df = (
            frequent_values(
                fact_df, f"xxhash64({key})", n_counters // 4, tracked=n_counters
            )
            .filter(f"count >= greatest({MIN_HOT_ROWS}, {rows_per_partition})")
            .selectExpr(
                "item", f"ceil({SALTS_PER_SHARE} * count / {rows_per_partition})"
            )
        )
        return cls(key, dict(hot_keys_df.collect()))

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return ``fact_df.join(lookup_df, key, how)``, salting hot keys to distribute their rows across tasks.

        Only lookup rows with hot keys are replicated.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the copies of unmatched lookup rows"
            )
        if not self.salts_by_hash:
            return fact_df.join(lookup_df, self.key, how)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.salts_by_hash)
        salt_counts = f"map_from_arrays(array({hashes}), array({', '.join(map(str, self.salts_by_hash.values()))}))"
        is_hot = f"xxhash64({self.key}) IN ({hashes})"
        n_salts = f"{salt_counts}[xxhash64({self.key})]"
        # The partition ID spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
        salt = (
            f"pmod(hash(spark_partition_id(), {', '.join(fact_df.columns)}), {n_salts})"
        )
        salted_df = fact_df.selectExpr("*", f"if({is_hot}, {salt}, 0) AS _salt")
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {n_salts} - 1, 0))) AS _salt"
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with salting on hot keys. Detecting them requires an extra scan of ``fact_df``."""
    return HotKeys.find(fact_df, key).join(fact_df, lookup_df, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def matching_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key also occurs in ``incoming_df``.

    An anti or outer join of an incoming batch with a table has to shuffle the table. Prefiltering with
    this semi join needs only a table scan, provided Spark finds the batch small enough to broadcast.
    """
    return existing_df.join(incoming_df.select(*key).distinct(), list(key), "left_semi")
