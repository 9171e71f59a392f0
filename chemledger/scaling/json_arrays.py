"""Parallel parsing of arbitrarily large JSON arrays.

Each document arrives as byte blocks (path, block, n_blocks, content), split without regard to JSON
syntax. The meaning of a block's commas depends on whether it starts outside a string, inside one,
or after a backslash. Each block is therefore scanned from all three states to produce a structural
summary, its "outline". Chaining a document's outlines locates a top-level comma in nearly every
block (based on Li et al., "Mison", 2017).

The pieces between those commas are wrapped in brackets and each parsed once, independently. The
document is a valid array if and only if every piece is a non-empty array.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from chemledger.functions.evaluation import with_column_evaluated_once
from chemledger.scaling.groups import repartition_for_compute
from chemledger.scaling.joins import broadcast_if_small
from chemledger.session import materialize

BLOCK_BYTES = 2 << 20

_OUTSIDE, _IN_STRING, _ESCAPED = _STATES = range(3)
_STEPS = np.zeros(256, np.int8)
_STEPS[list(b"[{")], _STEPS[list(b"]}")] = 1, -1
_CUTS = "path string, block int, piece int, comma int, n_pieces int"


def split_text_blocks(files: DataFrame) -> DataFrame:
    """Split each row's ``content`` into byte blocks, preserving the other columns."""
    n_blocks_sql = f"int(greatest(ceil(length(content) / {BLOCK_BYTES}), 1))"
    slice_sql = f"i -> substring(content, i * {BLOCK_BYTES} + 1, {BLOCK_BYTES})"
    binary_files = with_column_evaluated_once(
        files, "content", col("content").cast("binary")
    )
    blocks = binary_files.withColumn("n_blocks", expr(n_blocks_sql)).selectExpr(
        *files.drop("content").columns,
        "n_blocks",
        f"posexplode(transform(sequence(0, n_blocks - 1), {slice_sql})) AS (block, content)",
    )
    return materialize(blocks)


def parse_arrays(
    blocks: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (path, first, items) per document piece, where ``first`` is its first item's index.

    ``parse_fn`` must add an ``items`` array parsed from the ``text`` column, or null if the text is
    not a single JSON array. A document that is invalid or has a null block produces one row with
    null ``items``.
    """

    def parse_pieces(pieces: DataFrame) -> DataFrame:
        sanitized = pieces.withColumn("text", expr("make_valid_utf8(text)"))
        return materialize(
            parse_fn(sanitized).select(*pieces.drop("text").columns, "items")
        )

    single_block = blocks.filter("n_blocks = 1")
    multi_block = blocks.filter("n_blocks > 1")
    parsed = parse_pieces(
        single_block.selectExpr("path", "0L AS first", "string(content) AS text")
    )
    return (
        parsed
        if multi_block.isEmpty()
        else parsed.union(_with_item_offsets(parse_pieces(_pieces(multi_block))))
    )


def _pieces(blocks: DataFrame) -> DataFrame:
    """Reassemble blocks into (path, piece, text) rows; an obvious non-array gets one null text."""
    opens_array = col("content").cast("string").rlike(r"\A\s*+(\[|\z)")
    candidate_content = when((col("block") > 0) | opens_array, col("content"))
    outline = arrow_udf(_outlines, "array<array<bigint>>")(candidate_content).alias(
        "outline"
    )
    split_points = (
        blocks.select("path", "block", outline)
        .groupBy("path")
        .applyInArrow(_cuts, _CUTS)
    )
    split_sql = """stack(2, piece, if(comma < 0, content, substring(content, 1, comma)),
        piece + 1, if(comma < 0, NULL, substring(content, comma + 2))) AS (piece, bytes)"""
    fragments = (
        blocks.join(broadcast_if_small(split_points), ["path", "block"])
        .selectExpr("path", "block", "n_pieces", split_sql)
        .filter("bytes IS NOT NULL OR block = 0 AND piece = 0")
    )
    concat_sql = "array_join(sort_array(collect_list(struct(block, string(bytes) AS s))).s, '') AS text"
    bracketed_sql = (
        "concat(if(piece > 0, '[', ''), text, if(piece < n_pieces - 1, ']', ''))"
    )
    return (
        repartition_for_compute(fragments, "path", "piece")
        .groupBy("path", "piece", "n_pieces")
        .agg(expr(concat_sql))
        .selectExpr("path", "piece", f"if(n_pieces > 0, {bracketed_sql}, NULL) AS text")
    )


def _with_item_offsets(pieces: DataFrame) -> DataFrame:
    """Add each piece's starting item offset. Only the item counts are shuffled."""
    path_window = Window.partitionBy("path")
    n_items = col("n")
    n_pieces = count("*").over(path_window)
    is_valid = F.min(coalesce(n_items, lit(-1))).over(path_window) >= when(
        n_pieces > 1, 1
    ).otherwise(0)
    offsets = pieces.select("path", "piece", array_size("items").alias("n")).select(
        "path",
        "piece",
        (F.sum(n_items).over(path_window.orderBy("piece")) - n_items).alias("first"),
        is_valid.alias("sound"),
    )
    joined = pieces.join(
        broadcast_if_small(offsets.filter("sound OR piece = 0")), ["path", "piece"]
    )
    return joined.selectExpr("path", "first", "if(sound, items, NULL) AS items")


def _outlines(blocks: pa.Array) -> pa.Array:
    outlines = [
        None if data is None else [_scan_block(data, state) for state in _STATES]
        for data in blocks.to_pylist()
    ]
    return pa.array(outlines, pa.list_(pa.list_(pa.int64())))


def _scan_block(data: bytes, state: int) -> list[int]:
    """Return a block's end state, its depth change, and its outermost comma's depth and offset."""
    masked = re.sub(
        rb"\\.", b"  ", b" " + data[1:] if state == _ESCAPED else data, flags=re.S
    )
    byte_values = np.frombuffer(masked, np.uint8)
    in_string = np.logical_xor.accumulate(byte_values == ord('"')) ^ (state != _OUTSIDE)
    depths = np.cumsum(np.where(in_string, 0, _STEPS[byte_values]), dtype=np.int32)
    comma_offsets = np.flatnonzero((byte_values == ord(",")) & ~in_string)
    comma_offset = (
        comma_offsets[depths[comma_offsets].argmin()] if len(comma_offsets) else -1
    )
    end_state = (
        _ESCAPED
        if masked.endswith(b"\\")
        else _IN_STRING if in_string[-1] else _OUTSIDE
    )
    return [end_state, int(depths[-1]), int(depths[comma_offset]), int(comma_offset)]


def _cuts(outlines: pa.Table) -> pa.Table:
    """Return each block's starting piece and the offset of the comma ending it (-1 if none)."""
    split_points, state, depth, piece = [], _OUTSIDE, 0, 0
    if not outlines["outline"].null_count:
        for block, outline in enumerate(
            outlines.sort_by("block")["outline"].to_pylist()
        ):
            state, depth_delta, comma_depth, comma_offset = outline[state]
            is_top_level_comma = comma_offset >= 0 and depth + comma_depth == 1
            split_points.append(
                (block, piece, comma_offset if is_top_level_comma else -1)
            )
            depth, piece = depth + depth_delta, piece + is_top_level_comma
    is_balanced = split_points and (state, depth) == (_OUTSIDE, 0)
    rows = (
        [(*point, piece + 1) for point in split_points]
        if is_balanced
        else [(0, 0, -1, 0)]
    )
    columns = dict(
        zip(["block", "piece", "comma", "n_pieces"], np.array(rows, np.int32).T.copy())
    )
    return pa.table({"path": pa.repeat(outlines["path"][0], len(rows)), **columns})
