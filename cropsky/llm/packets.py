"""Serialise columns of 64-bit values into compressed packets, each shuffled as one Spark row."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from cropsky.llm.arrays import run_start_mask

ROWS_PER_BATCH = 500_000
PACKET_SCHEMA = "bucket int, packet binary"

Columns = Sequence[np.ndarray]


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress columns of any lengths. Byte shuffling lets unused high bytes compress away."""
    header = [len(columns), *map(len, columns)]
    values = np.concatenate([header, *(column.view(np.int64) for column in columns)])
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packet: bytes) -> list[np.ndarray]:
    """Decompress a packet into its columns, all viewed as int64."""
    byte_planes = pa.decompress(
        packet[8:], int.from_bytes(packet[:8]), "zstd", asbytes=True
    )
    values = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), 1)
        .view(np.int64)
        .ravel()
    )
    header_size = values[0] + 1
    return np.split(values[header_size:], np.cumsum(values[1 : header_size - 1]))


def rebatch(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Coalesce the input into non-empty batches of about ``ROWS_PER_BATCH`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= ROWS_PER_BATCH:
            merged = concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield merged
    if num_rows:
        yield concat_batches(buffer)


def concat_batches(batches: Iterable[Columns]) -> Columns:
    """Concatenate one or more batches into a single batch."""
    return [np.concatenate(column) for column in zip(*batches, strict=True)]


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width ranges."""
    return ((keys.view(np.uint64) >> 32) * num_buckets >> 32).view(np.int64)


def group_by_bucket(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the occupied bucket ids and each one's ascending indices into non-empty ``keys``."""
    bucket_ids = assign_buckets(keys, num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    return bucket_ids[order[starts]].astype(np.int32), np.split(order, starts[1:])
