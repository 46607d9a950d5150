"""Split CSV files into records in parallel, including quoted fields that span any number of lines.

Spark's multi-line reader assigns a whole file to one task. This module instead reads files as plain text,
in as many blocks (input splits) as Spark chooses. Each block computes its final quote state for both
possible initial states, outside and inside quotes; chaining those summaries resolves the actual initial
state of every block. Each block then merges its own lines into records, so only the lines of records that
span blocks are shuffled.

A quote opens a field only at the start of one, and closes it only at its end. If the next quote does neither,
the opening quote is unmatched: its line and those after it remain separate records for the parser to validate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df, run_concurrently, union_all
from marketloom.functions import csv_fields
from marketloom.model import Table
from marketloom.sources.scratch import scratch_table

# Broadcast the block metadata table for up to this many blocks (128 MB each by default).
MAX_BROADCAST_BLOCKS = 2_000_000

_QUOTED = '(?:[^"]++|"")*+'
_LAST_FIELD_OPEN = rf'(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}\z'

# Effect of a line on an already open quoted field: continue the record, end it, or invalidate the opening quote.
_GOES_ON, _ENDS_RECORD, _DISPROVES = range(3)
_OPENS = f"""contains(text, '"') AND text RLIKE r'\\A{_LAST_FIELD_OPEN}'"""
_EFFECT = f"""CASE
    WHEN NOT contains(text, '"') OR text RLIKE r'\\A{_QUOTED}(?:\\z|",{_LAST_FIELD_OPEN})' THEN {_GOES_ON}
    WHEN text RLIKE r'\\A{_QUOTED}"(?:,|\\r?\\z)' THEN {_ENDS_RECORD}
    ELSE {_DISPROVES}
END"""

# Sentinel for the start line of a record that began in an earlier block.
_INHERITED = -1


@dataclass
class _Block:
    """Block metadata: offsets from ``serial`` to ``record_id`` and ``record_no``, and cross-block record bounds.

    Lines before ``body_start`` belong to the record ``head_id``, and lines from ``body_end`` onward to ``tail_id``.
    A null id means the opening quote was unmatched, so each of those lines is a separate record.
    """

    block: int
    to_record_id: int
    to_record_no: int
    body_start: int
    body_end: int
    head_id: int | None = None
    tail_id: int | None = None


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as lines, with blocks stable across actions; ``serial`` is consecutive within a block."""
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS serial",
        "value AS text",
    )
    # Input splits depend on the available executors, so pin the splits of this physical plan.
    pinned_rdd = lines_df._jdf.queryExecution().toRdd()
    lines_df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            pinned_rdd, lines_df._jdf.schema(), False
        ),
        spark,
    )
    return lines_df.withColumn("block", F.xxhash64("file_name", "block_start"))


def _advance_record_start(
    record_start: int | None, line_no: int, opens_quote: bool, effect: int
) -> int | None:
    """Return the start line of the record still open after this line, or None if there is none."""
    if record_start is None or effect == _DISPROVES:
        return line_no if opens_quote else None
    return record_start if effect == _GOES_ON else None


def _summarise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each block from both quote states. ``head_end`` is the line ending or invalidating an inherited record."""
    summaries = defaultdict(
        lambda: {
            "outside": None,
            "inside": _INHERITED,
            "head_end": None,
            "head_effect": None,
        }
    )
    for batch in batches:
        for block, serial, opens_quote, effect in zip(
            *batch.to_pydict().values(), strict=True
        ):
            summary = summaries[block]
            if summary["inside"] == _INHERITED and effect != _GOES_ON:
                summary.update(head_end=serial, head_effect=effect)
            for initial_state in ("outside", "inside"):
                summary[initial_state] = _advance_record_start(
                    summary[initial_state], serial, opens_quote, effect
                )
    if summaries:
        rows = [{"block": block, **summary} for block, summary in summaries.items()]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema(dict.fromkeys(rows[0], pa.int64()))
        )


def _collect_block_summaries(lines_df: DataFrame) -> dict[int, Row]:
    """Collect one summary row for each block in which a quote could open or close a record."""
    flags_df = lines_df.selectExpr(
        "block", "serial", f"{_OPENS} AS opens", f"{_EFFECT} AS effect"
    )
    schema = "block long, outside long, inside long, head_end long, head_effect long"
    summaries_df = flags_df.filter(f"opens OR effect <> {_GOES_ON}").mapInArrow(
        _summarise_blocks, schema
    )
    return {row.block: row for row in summaries_df.collect()}


def _link_blocks(sizes: Iterable[Row], summaries: Mapping[int, Row]) -> list[_Block]:
    """Compute line offsets for all blocks in file order, and propagate each file's open record across blocks."""
    blocks, n_lines = [], 0
    for _, file_block_sizes in groupby(sorted(sizes), attrgetter("file_name")):
        file_start, spanned_blocks = n_lines, []
        for size in file_block_sizes:
            offset = n_lines - size.first_serial
            end = size.first_serial + size.n_lines
            block = _Block(
                size.block, offset, offset - file_start, size.first_serial, end
            )
            summary = summaries.get(size.block)
            blocks.append(block)
            n_lines += size.n_lines
            if spanned_blocks and (not summary or summary.inside == _INHERITED):
                block.body_start = end
                spanned_blocks.append(block)
            elif summary:
                record_start = summary.inside if spanned_blocks else summary.outside
                if spanned_blocks:
                    _resolve_spanning_record(spanned_blocks, block, summary)
                block.body_end, spanned_blocks = (
                    (end, []) if record_start is None else (record_start, [block])
                )
    return blocks


def _resolve_spanning_record(
    spanned_blocks: Sequence[_Block], block: _Block, summary: Row
) -> None:
    block.body_start = summary.head_end
    if summary.head_effect == _ENDS_RECORD:
        first_block, *continuation_blocks = *spanned_blocks, block
        first_block.tail_id = first_block.body_end + first_block.to_record_id
        block.body_start += 1
        for continuation_block in continuation_blocks:
            continuation_block.head_id = first_block.tail_id


def _merge_record_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each record's lines into its first line, buffering incomplete records across batches."""
    buffered, is_start, record_start = [], bytearray(), None

    def flush_records(n_lines: int) -> pa.RecordBatch:
        lines = pa.concat_batches(buffered)
        start_indices = np.flatnonzero(is_start[:n_lines])
        buffered[:] = [lines.slice(n_lines)]
        del is_start[:n_lines]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(np.append(start_indices, n_lines), lines["text"]),
            b"\n",
        )
        return (
            lines.drop_columns(["text", "opens", "effect"])
            .take(start_indices)
            .append_column("text", texts)
        )

    for batch in batches:
        opens = batch["opens"].to_numpy(zero_copy_only=False)
        effects = batch["effect"].to_numpy()
        offset = len(is_start)
        buffered.append(batch)
        is_start += b"\x01" * batch.num_rows
        for row_idx in np.flatnonzero(opens | (effects != _GOES_ON)).tolist():
            if record_start is not None and effects[row_idx] == _ENDS_RECORD:
                is_start[record_start + 1 : offset + row_idx + 1] = bytes(
                    offset + row_idx - record_start
                )
            record_start = _advance_record_start(
                record_start, offset + row_idx, opens[row_idx], effects[row_idx]
            )
        if record_start != 0:
            yield flush_records(len(is_start) if record_start is None else record_start)
            record_start = None if record_start is None else 0
    if is_start:
        yield flush_records(len(is_start))


def _assemble_multiline_records(numbered_df: DataFrame, table: Table) -> DataFrame:
    """Assemble numbered lines into records, for files that contain multi-line records."""
    outside_body = "serial < body_start OR serial >= body_end"
    lines_df = numbered_df.selectExpr(
        "record_id",
        "file_name",
        "record_no",
        "CASE WHEN serial < body_start THEN head_id WHEN serial >= body_end THEN tail_id END AS straddler",
        "binary(text) AS text",
        f"NOT ({outside_body}) AND {_OPENS} AS opens",
        f"if(serial IN (body_start, body_end), {_DISPROVES}, if({outside_body}, {_GOES_ON}, {_EFFECT})) AS effect",
    )
    fragments_df = scratch_table(
        lines_df.mapInArrow(
            _merge_record_lines, lines_df.drop("opens", "effect").schema
        )
    )
    fragments_df = fragments_df.withColumn("text", F.expr("string(text)"))
    cross_block_df = (
        fragments_df.filter("straddler IS NOT NULL")
        .groupBy(F.col("straddler").alias("record_id"), "file_name")
        .agg(
            F.min("record_no"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(record_no, text))).text, '\n')"
            ),
        )
    )
    records_df = (
        fragments_df.filter("straddler IS NULL").drop("straddler").union(cross_block_df)
    )

    # A header may span lines but must not absorb data records. If it might have, split it back into lines.
    n_fields = len(table.csv_fields)
    may_contain_records = rf"""size(split(text, ',')) <> {n_fields}
        OR exists(split(text, '\n'), line -> array_size({csv_fields.tokens("line")}) <=> {n_fields})"""
    parts_expr = rf"if(record_no = 0 AND ({may_contain_records}), split(text, '\n'), array(text))"
    return records_df.selectExpr(
        "*", f"posexplode({parts_expr}) AS (place, part)"
    ).selectExpr(
        "record_id + place AS record_id",
        "file_name",
        "record_no + place AS record_no",
        "part AS text",
    )


def read_records(
    spark: SparkSession, paths: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Read each table's data records, excluding headers. Only one row per block is collected to the driver."""
    line_dfs = run_concurrently(
        spark, lambda table: _read_lines(spark, paths[table]), paths
    )
    sizes = (
        union_all(
            df.withColumn("table_name", F.lit(table.name))
            for table, df in line_dfs.items()
        )
        .groupBy("file_name", "block_start", "block", "table_name")
        .agg(
            *map(
                F.expr,
                (
                    "min(serial) AS first_serial",
                    "count(*) AS n_lines",
                    f"bool_or({_OPENS}) AS opens",
                ),
            )
        )
        .collect()
    )
    multiline_tables = {size.table_name for size in sizes if size.opens}
    multiline_dfs = [
        df for table, df in line_dfs.items() if table.name in multiline_tables
    ]
    blocks = _link_blocks(
        sizes,
        _collect_block_summaries(union_all(multiline_dfs)) if multiline_dfs else {},
    )
    schema = ", ".join(f"{name} long" for name in _Block.__annotations__)
    blocks_df = create_literal_df(spark, [astuple(block) for block in blocks], schema)
    blocks_df = (
        F.broadcast(blocks_df) if len(blocks) <= MAX_BROADCAST_BLOCKS else blocks_df
    )

    def build_records(table: Table) -> DataFrame:
        df = line_dfs[table].join(blocks_df, "block")
        if len(blocks) > MAX_BROADCAST_BLOCKS:
            df = df.repartition("block").sortWithinPartitions("block", "serial")
        df = df.selectExpr(
            "*",
            "serial + to_record_id AS record_id",
            "serial + to_record_no AS record_no",
        )
        return (
            _assemble_multiline_records(df, table)
            if table.name in multiline_tables
            else df
        ).selectExpr(
            "record_id",
            f"'{table.name}' AS table_name",
            "file_name",
            "record_no",
            "text AS record_text",
        )

    return union_all(run_concurrently(spark, build_records, line_dfs).values()).filter(
        "record_no <> 0"
    )
