"""Full history of a stream, stored so that each micro-batch reads only the rows it needs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.stored_table import StoredTable

RUNS_PER_MERGE = 8
# A lookup with more slots than this would touch most pages anyway, so it falls back to a full scan.
MAX_LOOKUP_SLOTS = 10_000
MAX_LOOKUP_RANGES = 128


def _slot_ranges_sql(slots: Sequence[int]) -> str:
    """Build the tightest range predicate covering the sorted slots. Parquet uses only the min/max of a long IN list."""
    widest_gaps = sorted(range(1, len(slots)), key=lambda i: slots[i - 1] - slots[i])
    splits = sorted(
        i for i in widest_gaps[: MAX_LOOKUP_RANGES - 1] if slots[i] - slots[i - 1] > 1
    )
    terms = [
        f"slot >= {slots[start]} AND slot <= {slots[end - 1]}"
        for start, end in pairwise([0, *splits, len(slots)])
    ]
    return " OR ".join(terms)


class History:
    """Stores rows in runs sorted by an integer key, computed by the SQL expression ``slot``.

    Sorting lets lookups skip most pages using Parquet statistics. Each batch appends a run, named after the
    range of batch ids it covers. Runs of equal span are compacted, so the run count grows logarithmically
    with the number of batches. A merged run supersedes its source runs as soon as it becomes visible.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, slot: str):
        self._table = StoredTable(spark, path, f"{schema}, slot int")
        self._slot = slot

    def _runs(self) -> list[range]:
        stored_runs = [
            range(*map(int, name.split("-"))) for name in self._table.batches()
        ]
        active_runs = []
        for run in sorted(stored_runs, key=lambda run: (run.start, -run.stop)):
            if not active_runs or run.start >= active_runs[-1].stop:
                active_runs.append(run)
        return active_runs

    @staticmethod
    def _name(run: range) -> str:
        return f"{run.start:09d}-{run.stop:09d}"

    def _read(self, runs: Sequence[range]) -> DataFrame:
        return self._table.read_batches([self._name(run) for run in runs])

    def _merge_before(self, batch_id: int) -> None:
        while True:
            latest_runs = [run for run in self._runs() if run.stop <= batch_id][
                -RUNS_PER_MERGE:
            ]
            if len(latest_runs) < RUNS_PER_MERGE or len(latest_runs[0]) > len(
                latest_runs[-1]
            ):
                return
            df = self._read(latest_runs)
            # Range-partition on the other columns too, to spread a skewed slot across partitions.
            merged_df = df.repartitionByRange("slot", *df.columns).sortWithinPartitions(
                "slot"
            )
            self._table.append(
                merged_df, self._name(range(latest_runs[0].start, latest_runs[-1].stop))
            )
            self._table.discard_own_batches([self._name(run) for run in latest_runs])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store batch ``batch_id`` idempotently. Earlier batches can no longer be replayed afterwards."""
        if not any(batch_id in run for run in self._runs()):
            self._merge_before(batch_id)
            sorted_df = rows.selectExpr(
                "*", f"{self._slot} AS slot"
            ).sortWithinPartitions("slot")
            self._table.append(sorted_df, self._name(range(batch_id, batch_id + 1)))

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of the latest batch, ``batch_id``, including the ``slot`` column."""
        return self._read([range(batch_id, batch_id + 1)])

    def look_up(self, slots: DataFrame, before: int) -> DataFrame:
        """Return a superset of the rows matching the single-column ``slots``, from batch ids below ``before``."""
        df = self._read([run for run in self._runs() if run.stop <= before])
        lookup_slots = sorted(
            slot for slot, in slots.distinct().head(MAX_LOOKUP_SLOTS + 1)
        )
        if len(lookup_slots) <= MAX_LOOKUP_SLOTS:
            df = df.filter(_slot_ranges_sql(lookup_slots) if lookup_slots else "false")
        return df.drop("slot")

    def read(self) -> DataFrame:
        return self._read(self._runs()).drop("slot")
