"""Looking up corpus-wide facts about millions of keys without a row per key.

Documents are grouped into blocks of bounded size. A block sends each of its
distinct 64-bit keys once, sorted and cut into buckets by value, as packed
arrays; a bucket merges what all blocks sent and answers each block with one
value per key, in the order sent. A key found in very many documents
therefore costs one entry per block, and no group grows with its frequency.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, which bounds the memory of the task that reads it.
BLOCK_BYTES = 12_000_000
#: Blocks made at least, so that small inputs also spread over the cluster.
MIN_BLOCKS = 48


def count_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` the texts of ``docs`` fill."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(MIN_BLOCKS, -(-total // block_bytes))


def cut_points(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted ``keys`` cross from one of ``buckets`` equal ranges of values to the next."""
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs, after a byte that tells how many."""
    numbers = np.ascontiguousarray(numbers).astype(np.uint64, copy=False)
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The integers of :func:`pack_numbers`, as unsigned 64-bit numbers."""
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, : packed[0]] = planes.T
    return whole.view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, packed as the differences between them."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed), dtype=np.uint64)
