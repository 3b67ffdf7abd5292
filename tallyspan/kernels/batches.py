"""Conversion between Arrow record batches and the NumPy blocks that kernels operate on."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# Equal-length columns keyed by name. ``v`` is a matrix with one row per point. Kernels receive blocks sorted by
# ``id``, so breaking ties by first index always selects the smallest id.
Block = dict[str, np.ndarray]

_OUTPUT_BATCH_ROWS = 1 << 16


def take(block: Block, indexer) -> Block:
    """Return the rows of ``block`` selected by ``indexer``."""
    return {name: column[indexer] for name, column in block.items()}


def concat_blocks(*blocks: Block) -> Block:
    """Concatenate ``blocks`` row-wise, using the columns of the first block."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def distinct(*blocks: Block) -> Block:
    """Return the points of all ``blocks``, deduplicated and sorted by id."""
    merged = concat_blocks(*blocks)
    return take(merged, np.unique(merged["id"], return_index=True)[1])


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-width vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def to_block(table: pa.Table) -> Block:
    """Convert the columns of ``table`` to NumPy arrays, preserving row order."""
    return {
        name: _to_numpy(table[name].combine_chunks()) for name in table.column_names
    }


def to_table(block: Block, schema: pa.Schema) -> pa.Table:
    """Convert ``block`` to an Arrow table containing the columns in ``schema``."""
    return pa.table(
        [_to_arrow([block[field.name]], field.type) for field in schema], schema=schema
    )


def apply_kernel(
    batches: Iterable[pa.RecordBatch],
    kernel: Callable,
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Call ``kernel`` once per row and combine its output columns into record batches."""
    for batch in batches:
        results, lengths, n_buffered = [], [], 0
        for n_processed, args in enumerate(
            zip(*(_iter_column_values(batch[name]) for name in input_cols)), start=1
        ):
            with np.errstate(over="ignore", invalid="ignore"):
                results.append(kernel(*args))
            lengths.append(len(results[-1][schema.names[-1]]))
            n_buffered += lengths[-1]
            if n_buffered >= _OUTPUT_BATCH_ROWS or n_processed == batch.num_rows:
                source_indices = np.repeat(
                    np.arange(n_processed - len(results), n_processed), lengths
                )
                columns = [
                    (
                        batch[field.name].take(source_indices)
                        if field.name in passthrough_cols
                        else _to_arrow(
                            [result[field.name] for result in results], field.type
                        )
                    )
                    for field in schema
                ]
                yield pa.record_batch(columns, names=schema.names)
                results, lengths, n_buffered = [], [], 0


def build_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted blocks of each panel pair into tiles, buffering only the first panel and streaming the second."""
    current_key, buffered_blocks = None, []
    for batch in batches:
        for i, metadata in enumerate(batch.drop_columns("points").to_pylist()):
            # Compare group keys by repr so that NaN equals itself.
            pair_key = (repr(metadata["group"]), metadata["meeting"])
            row = batch.slice(i, 1)
            if pair_key != current_key:
                current_key, buffered_blocks = pair_key, []
            if metadata["meets"]:
                for left_metadata, left_row in buffered_blocks:
                    if (
                        metadata["block"] < left_metadata["n_partners"]
                        and left_metadata["block"] < metadata["n_partners"]
                    ):
                        yield left_row.append_column("others", row["points"])
                if metadata["waits"] and metadata["block"] < metadata["n_partners"]:
                    yield row.append_column("others", pa.nulls(1))
            if metadata["waits"]:
                buffered_blocks.append((metadata, row))


def local_blocks(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of about ``capacity`` points into a block, or one block per ``group`` if that column exists."""
    buffered_batches, n_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_rows += batch.num_rows
        if n_rows >= capacity:
            yield _pack_rows(pa.concat_batches(buffered_batches))
            buffered_batches, n_rows = [], 0
    if n_rows:
        yield _pack_rows(pa.concat_batches(buffered_batches))


def joined_blocks(
    batches: Iterable[pa.RecordBatch], capacity: int, stretch: int
) -> Iterator[pa.RecordBatch]:
    """Variant of ``local_blocks`` for a small number of groups.

    Within each window of ``stretch`` rows, blocks of the same group are merged up to ``capacity`` points.
    Rows are grouped one chunk at a time and blocks are yielded individually, so a window is never copied in full.
    """
    parts_by_group, n_rows = defaultdict(list), 0
    for batch in local_blocks(batches, capacity):
        # Compare group keys by repr so that NaN equals itself.
        for i, key in enumerate(map(repr, batch["group"].to_pylist())):
            part = batch.slice(i, 1)
            if (
                key in parts_by_group
                and sum(map(_count_points, [*parts_by_group[key], part])) > capacity
            ):
                yield _merge_block_parts(parts_by_group.pop(key))
            parts_by_group[key].append(part)
        n_rows += _count_points(batch)
        if n_rows >= stretch:
            yield from map(_merge_block_parts, parts_by_group.values())
            parts_by_group, n_rows = defaultdict(list), 0
    yield from map(_merge_block_parts, parts_by_group.values())


def _count_points(blocks: pa.RecordBatch) -> int:
    offsets = blocks["points"].field("id").offsets
    return offsets[-1].as_py() - offsets[0].as_py()


def _merge_block_parts(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge ``group, points`` rows of the same group into a single row."""
    points = pa.concat_arrays([part["points"] for part in parts])
    columns = (list_array.flatten() for list_array in points.flatten())
    merged_columns = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in columns
    ]
    block = pa.StructArray.from_arrays(merged_columns, points.type.names)
    return pa.record_batch({"group": parts[0]["group"], "points": block})


def _pack_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    if "group" not in batch.schema.names:
        return pa.record_batch(
            {"points": _build_block_column(batch, np.array([0, batch.num_rows]))}
        )
    keys = {f"key{i}": key for i, key in enumerate(batch["group"].flatten())}
    groups = pa.table({**keys, "row": np.arange(batch.num_rows)}).group_by(
        list(keys), use_threads=False
    )
    group_indices = groups.aggregate([("row", "list")])["row_list"].combine_chunks()
    batch, offsets = batch.take(group_indices.values), group_indices.offsets.to_numpy()
    points = _build_block_column(batch.drop_columns("group"), offsets)
    return pa.record_batch(
        {"group": batch["group"].take(offsets[:-1]), "points": points}
    )


def _build_block_column(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.StructArray:
    """Build one block, in its Spark struct-of-arrays layout, per row range between consecutive ``offsets``."""
    list_arrays = (
        (
            pa.ListArray.from_arrays(column.offsets.take(offsets), column.values)
            if name == "v"
            else pa.ListArray.from_arrays(offsets, column)
        )
        for name, column in zip(batch.schema.names, batch.columns)
    )
    return pa.StructArray.from_arrays(list_arrays, batch.schema.names)


def _iter_column_values(column: pa.Array) -> Iterable:
    """Return one value per row: a block for struct columns (None if it has no points), otherwise a Python value."""
    if not pa.types.is_struct(column.type):
        return column.to_pylist()
    list_arrays = dict(zip(column.type.names, column.flatten()))
    sizes = list_arrays["id"].value_lengths().fill_null(0).to_numpy()
    points = {name: _to_numpy(values.flatten()) for name, values in list_arrays.items()}
    points["v"] = points["v"].reshape(sizes.sum(), -1 if sizes.any() else 0)
    if (points["id"][1:] < points["id"][:-1]).any():
        points = take(
            points, np.lexsort((points["id"], np.repeat(np.arange(len(sizes)), sizes)))
        )
    bounds = pairwise([0, *np.cumsum(sizes).tolist()])
    return (
        take(points, slice(start, end)) if start < end else None
        for start, end in bounds
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return to_matrix(column)
    if column.null_count == 0 and (
        pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    ):
        return column.to_numpy()
    return np.fromiter(column.to_pylist(), dtype=object, count=len(column))


def _to_arrow(parts: list, data_type: pa.DataType) -> pa.Array:
    """Concatenate a column's parts (NumPy arrays, lists of Python values or lists of blocks) into an Arrow array."""
    if isinstance(parts[0], np.ndarray):
        values = np.concatenate(parts)
        if values.ndim == 1:
            return pa.array(values, data_type)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * values.shape[1], values.ravel(), data_type
        )
    values = list(chain.from_iterable(parts))
    if not pa.types.is_struct(data_type):
        return pa.array(values, data_type)
    field_types = {
        field.name: field.type if field.name == "v" else field.type.value_type
        for field in data_type
    }
    batch = pa.record_batch(
        {
            name: _to_arrow([block[name] for block in values], field_types[name])
            for name in field_types
        }
    )
    return _build_block_column(
        batch, np.cumsum([0, *(len(block["id"]) for block in values)])
    )
