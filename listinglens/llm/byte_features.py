"""Fixed-size passages of text as hashed letter-triple frequencies, computed from raw bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PASSAGE_BYTES = 512
BUCKETS = 1024


def passages(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """(features, first): one row per passage of ``PASSAGE_BYTES`` bytes, and where each
    text's passages begin, one entry more than texts.

    A row holds the square roots of its byte triples' shares, by hash bucket, so every row
    with a triple has length one. Null, empty and very short texts are one row of zeros.
    """
    texts = pc.fill_null(texts, "").cast(pa.binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()) + b"\0\0", np.uint8).astype(np.uint32)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.cumsum(sizes) - sizes
    triple = data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D
    bucket = ((triple ^ (triple >> 15)) * np.uint32(0x2C1B3C6D) >> np.uint32(22)).astype(np.int64) % buckets
    place = np.arange(len(bucket)) - np.repeat(starts, sizes)
    row = np.repeat(first[:-1], sizes) + place // PASSAGE_BYTES
    whole = place + 2 < np.repeat(sizes, sizes)  # a triple lies within its text
    table = np.bincount((row * buckets + bucket)[whole], minlength=int(first[-1]) * buckets)
    table = table.reshape(-1, buckets).astype(np.float32)
    return np.sqrt(table / np.maximum(table.sum(1, keepdims=True), 1)), first


def all_passages(texts, at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """:func:`passages` of a longer series of texts, some at a time to spare memory."""
    parts = [passages(pa.array(texts[i:i + at_once], pa.string())) for i in range(0, len(texts), at_once)]
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    return np.concatenate([x for x, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])
