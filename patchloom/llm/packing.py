"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchloom.llm.byte_bpe import Encoder
from patchloom.llm.documents import share, sanitized_text
from patchloom.llm.floods import assign_blocks, repartition_for_grouping

_PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, token_ids binary"

_Window = tuple[int, list[int]]


def partition_by_differencing(sizes: Sequence[int], num_windows: int) -> list[_Window]:
    """Balance items across ``num_windows`` windows and return the load and item indices of each non-empty window.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum and
    minimum load are merged, pairing the heaviest window of one with the lightest of the other, until one remains.
    A partition is a heap of its non-empty windows only, so merge cost scales with the smaller partition's window count.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The heavier windows pair with empty ones, so only the lightest on each side need to be merged.
        overlap = range(len(windows) + len(other_windows) - num_windows)
        lightest, other_lightest = [heapq.heappop(windows) for _ in overlap], [
            heapq.heappop(other_windows) for _ in overlap
        ]
        other_windows += [
            (left[0] + right[0], left[1] + right[1])
            for left, right in zip(lightest, reversed(other_lightest))
        ]
        for window in other_windows:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, max(other_windows)[0])
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def pack_balanced_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each window's item indices, starting with the fewest possible windows and adding more on overflow."""
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    partial_items = [item for item, size in enumerate(sizes) if size < capacity]
    partial_sizes = [sizes[item] for item in partial_items]
    num_windows, overflow, windows = 0, sum(partial_sizes), []
    while overflow:
        num_windows += math.ceil(overflow / capacity)
        windows = partition_by_differencing(partial_sizes, num_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
    full_windows = [[item] for item, size in enumerate(sizes) if size == capacity]
    return full_windows + [
        [partial_items[index] for index in sorted(indices)] for _, indices in windows
    ]


def _split_token_spans(
    num_tokens: int, capacity: int, grain: int
) -> Iterator[tuple[int, int]]:
    remainder = num_tokens % capacity
    return pairwise(
        sorted(
            {
                *range(0, num_tokens, capacity),
                num_tokens - remainder % grain,
                num_tokens,
            }
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    grain: int = 256,
    pool_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack its pieces into sequences of ``capacity`` tokens.

    Returns one row per piece: its ``doc_id``, the document's ``doc_tokens``, its ``start`` and ``length`` in the
    document, its ``sequence_id`` and contiguous ``offset`` in that sequence, and its ``token_ids`` as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    A document fills whole sequences first. The remainder is split once more, at a multiple of ``grain``, which gives
    the differencing algorithm small items to balance sequences with. Setting ``grain`` to ``capacity`` keeps remainders
    intact, but raises padding from under one percent to a few percent. Documents are hash-partitioned into pools of
    about ``pool_bytes`` that are packed independently, so the result is deterministic across retries. It depends on
    input partitioning only when the duplicates of one row exceed a pool and are spread across all pools.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id; size
    ties are broken by id and text. Other columns are dropped. Executors do not need the tokenizer file.
    A very long text is encoded in full and spans as many sequences as needed. Empty input returns no rows.
    """
    broadcast_encoder = share(docs, Encoder(tokenizer_file))
    end_token = np.array([end_id], "<u4")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def pack_pool(pool: pa.Table) -> pa.Table:
        first_sequence_id = pool["pool"][0].as_py() << 32
        doc_ids = pool["doc_id"].to_pylist()
        sorted_rows = pc.sort_indices(
            pool, [("doc_id", "ascending"), ("text", "ascending")]
        ).to_pylist()
        tokens = [
            np.concatenate([ids, end_token])
            for ids in broadcast_encoder.value.encode(pool["text"].combine_chunks())
        ]
        pieces = [
            (row, *span)
            for row in sorted_rows
            for span in _split_token_spans(len(tokens[row]), capacity, grain)
        ]
        windows = pack_balanced_windows(
            [end - start for _, start, end in pieces], capacity
        )
        records = []
        for sequence_id, items in enumerate(windows, first_sequence_id):
            offset = 0
            for row, start, end in (pieces[item] for item in items):
                ids = tokens[row][start:end]
                records.append(
                    (
                        doc_ids[row],
                        len(tokens[row]),
                        start,
                        len(ids),
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        return pa.table(list(zip(*records)), schema=arrow_schema)

    assigned_docs, total_bytes = assign_blocks(
        docs.select("doc_id", "text"), pool_bytes
    )
    pools = assigned_docs.select(
        col("block").alias("pool"),
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
    )
    return (
        repartition_for_grouping(pools, total_bytes / pool_bytes, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, unpadded ``token_ids`` and ``piece_offsets``.

    Empty input returns no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.withColumns(
        {"token_ids": concatenated_ids, "piece_offsets": col("pieces.offset")}
    ).drop("pieces")
