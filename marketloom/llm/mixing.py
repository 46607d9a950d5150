"""Mix possibly overlapping data sources according to target weights.

Word counts are aggregated by source membership pattern, a min-cost flow allocates a word quota to each pattern,
and whole documents are then sampled in a seeded order. The result is a small set of rules that determines each
document's copy count, so no text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketloom.frames import create_literal_df
from marketloom.llm.corpus import coalesce_id, materialize_lookup_table, coalesce_text
from marketloom.llm.quota_flow import (
    Pattern,
    Source,
    allocate_capped_targets,
    route_quotas,
)
from marketloom.llm.texts import WORD_PATTERN
from marketloom.sources.scratch import scratch_table

MAX_PATTERNS = 200_000
MIN_LOT_DOCS = 200

Weights = Mapping[Source, float]


def cycling_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns these weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def _source_membership(docs: DataFrame) -> Column:
    """Return each row's distinct sources as a JSON array. Rows with no source are assigned to the null source."""
    if isinstance(docs.schema["source"].dataType, ArrayType):
        sources = F.array_sort(F.array_distinct(docs["source"].cast("array<string>")))
        return F.when(F.size(sources) > 0, F.to_json(sources)).otherwise("[null]")
    return F.to_json(F.array(docs["source"].cast("string")))


def _sampling_keys(docs: DataFrame, seed: int) -> list[Column]:
    """Return the membership hash (``pattern``) and the seeded ID hash that sets the sampling order (``draw``)."""
    return [
        F.xxhash64(_source_membership(docs)).alias("pattern"),
        F.xxhash64(F.lit(seed), coalesce_id(docs)).alias("draw"),
    ]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``flows`` holds the word count each membership pattern contributes to each of its sources."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    flows: dict[tuple[Pattern, Source], int]
    seed: int
    _sized: DataFrame
    _rules: DataFrame
    _fillers: DataFrame

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        has_extra_copy = "coalesce(pmod(draw, n_lots) < last_lot OR fills, false)"
        return (
            keyed_df.join(self._rules, "pattern")
            .join(self._fillers, ["pattern", "draw"], "left")
            .withColumn(
                "copies",
                F.expr(f"if(has_words, passes + CAST({has_extra_copy} AS int), 0)"),
            )
        )

    def selection(self) -> DataFrame:
        """Return ``doc_id, source, size, copies, taken`` for each row used to build the plan."""
        return self._with_copies(
            self._sized.withColumn("has_words", F.col("size") > 0)
        ).selectExpr("doc_id", "source", "size", "copies", "copies * size AS taken")

    def take(self, docs: DataFrame) -> DataFrame:
        """Return one row per planned copy. ``copy_no`` starts at 1 and overwrites any existing column of that name."""
        has_words = coalesce_text(docs).rlike(WORD_PATTERN).alias("has_words")
        numbered_df = docs.withColumn("copy_no", F.lit(0))
        keyed_df = numbered_df.select(
            *_sampling_keys(docs, self.seed),
            has_words,
            F.struct(numbered_df["*"]).alias("row"),
        )
        copies_df = (
            self._with_copies(keyed_df)
            .where("copies > 0")
            .selectExpr("row", "explode(sequence(1, copies)) AS n")
        )
        return copies_df.select(
            F.col("row").withField("copy_no", F.col("n")).alias("row")
        ).select("row.*")


def _fill_lot(lot: pd.DataFrame) -> pd.DataFrame:
    """Greedily select, in seeded order, the documents that fit the remaining word budget.

    The smallest unselected document is then added if it brings the total closer to the budget.
    """
    sizes = lot.set_index("draw")["size"].sort_index()
    remaining_words = int(lot["room"].iloc[0])
    selected_keys = []
    for sample_key, size in sizes.items():
        if size <= remaining_words:
            selected_keys.append(sample_key)
            remaining_words -= size
    unselected_sizes = sizes.drop(selected_keys)
    if len(unselected_sizes) and unselected_sizes.min() < 2 * remaining_words:
        selected_keys.append(unselected_sizes.idxmin())
    return pd.DataFrame(
        {
            "pattern": lot["pattern"].iloc[0],
            "draw": pd.Series(selected_keys, dtype="int64"),
            "fills": True,
        }
    )


def _sample_partial_pass(
    doc_sizes_df: DataFrame, quotas_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sample the documents for each pattern's final partial pass without sorting a whole pattern in one task.

    Documents are hashed into buckets (lots). Whole buckets are selected while they fit the word budget, followed by
    individual documents from the next bucket. Rows with the same ID share a ``draw`` key and are aggregated before
    that bucket is loaded into pandas, so any number of duplicates reduces to one row.
    """
    bucketed_df = doc_sizes_df.join(F.broadcast(quotas_df), "pattern").withColumn(
        "lot", F.expr("pmod(draw, n_lots)")
    )
    preceding_words = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("lot")
    ) - F.col("size")
    boundary_buckets_df = (
        bucketed_df.groupBy("pattern", "rest", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", F.col("rest") - preceding_words)
        .where("room >= 0 AND room < size")
        .selectExpr("pattern", "lot AS last_lot", "room")
    )
    rules_df = materialize_lookup_table(
        quotas_df.join(boundary_buckets_df, "pattern", "left")
    )
    boundary_sample_df = (
        doc_sizes_df.join(rules_df, "pattern")
        .where("pmod(draw, n_lots) = last_lot")
        .groupBy("pattern", "draw", "room")
        .agg(F.sum("size").alias("size"))
        .groupBy("pattern")
        .applyInPandas(
            lambda lot: _fill_lot(lot), "pattern long, draw long, fills boolean"
        )
    )
    return rules_df, materialize_lookup_table(boundary_sample_df)


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_words`` words, defaulting to the total word count of the input.

    ``source`` is a name, or an array of names for overlapping sources; each sampled word counts towards one of them.
    ``weights`` may be a callable, which receives the source names in code point order with null last. Sources without
    a weight get no quota. Documents are sampled whole and at most ``max_repeats`` times, so a pattern's word count
    deviates from its plan by at most half a document. Quotas are underfilled if overlapping sources cannot meet all
    of them. The flow is solved on the driver, so more than ``MAX_PATTERNS`` distinct patterns raises ``ValueError``.

    Null is treated as a regular source. Null or empty texts have no words and are never sampled. Rows with the same
    ID (including null) and sources are each counted and get the same number of copies. Empty input produces an
    empty mix. Sampling is deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    word_count = (
        F.regexp_count(coalesce_text(docs), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes_df = scratch_table(
        docs.select("doc_id", "source", word_count, *_sampling_keys(docs, seed))
    )
    totals_df = doc_sizes_df.groupBy("pattern", _source_membership(doc_sizes_df)).agg(
        F.sum("size"), F.count("*")
    )
    rows = sorted(totals_df.limit(MAX_PATTERNS + 1).collect())
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have more than {MAX_PATTERNS} combinations of sources"
        )
    pattern_stats = {
        tuple(json.loads(membership)): (key, n_words, n_docs)
        for key, membership, n_words, n_docs in rows
    }

    pattern_sizes = {
        pattern: n_words for pattern, (_, n_words, _) in pattern_stats.items()
    }
    source_sizes = Counter()
    for pattern, n_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    word_budget = sum(pattern_sizes.values()) if total_words is None else total_words
    targets = allocate_capped_targets(source_sizes, weights, word_budget, max_repeats)
    flows = route_quotas(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    allocated_words = Counter()
    for (pattern, _), n_words in flows.items():
        allocated_words[pattern] += n_words
    quotas = [
        (
            key,
            *divmod(allocated_words[pattern], max(1, n_words)),
            max(1, min(n_docs // MIN_LOT_DOCS, math.isqrt(n_docs))),
        )
        for pattern, (key, n_words, n_docs) in pattern_stats.items()
    ]
    quotas = create_literal_df(
        docs.sparkSession, quotas, "pattern long, passes int, rest long, n_lots long"
    )
    return MixPlan(
        dict(source_sizes),
        targets,
        flows,
        seed,
        doc_sizes_df,
        *_sample_partial_pass(doc_sizes_df, quotas),
    )
