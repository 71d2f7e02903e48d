"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Block layout (little-endian):

    4 bytes             block minimum, which is subtracted from every value to get its delta
    1 byte              bit width that covers the chosen percentile of the deltas
    1 byte              number of exceptions (deltas that exceed the bit width)
    1 byte              number of bytes needed for the high bits of the largest exception
    16 * width bytes    bit-packed low bits of all deltas
    per exception       one byte for its index in the block, followed by its high bits

The last block is padded by repeating the last value. The block offset index allows random access to any block.
"""

import math

import numpy as np

from rentfold.llm.arrays import sizes_to_offsets, positions_within_runs

BLOCK_VALUES = 128
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _packed_bytes(width: np.ndarray) -> np.ndarray:
    return width.astype(np.int64) * (BLOCK_VALUES // 8)


def _exception_starts(
    headers: np.ndarray, block_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception record."""
    counts = headers["exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(headers)), counts)
    base_offsets = block_starts + HEADER.itemsize + _packed_bytes(headers["width"])
    return block_idx, base_offsets[block_idx] + positions_within_runs(counts) * (
        1 + headers["high_bytes"][block_idx]
    )


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the byte offset of each block."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), mode="edge"
    ).reshape(-1, BLOCK_VALUES)
    ordered = np.sort(blocks, axis=1)
    deltas = blocks - ordered[:, :1]
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = ordered[:, 0]
    headers["width"] = _bit_length(
        ordered[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1] - ordered[:, 0]
    )
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    exception_bytes = headers["exceptions"].astype(np.int64) * (
        1 + headers["high_bytes"]
    )
    offsets = sizes_to_offsets(
        HEADER.itemsize + _packed_bytes(headers["width"]) + exception_bytes
    )
    encoded = np.zeros(offsets[-1], np.uint8)
    block_starts = offsets[:-1]
    encoded[block_starts[:, None] + np.arange(HEADER.itemsize)] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)

    for width in np.unique(headers["width"]):
        same_width_idx = np.flatnonzero(headers["width"] == width)
        bits = np.unpackbits(
            deltas[same_width_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        byte_offsets = (
            block_starts[same_width_idx, None]
            + HEADER.itemsize
            + np.arange(_packed_bytes(width))
        )
        encoded[byte_offsets.ravel()] = np.packbits(bits, bitorder="little")

    block_idx, record_starts = _exception_starts(headers, block_starts)
    encoded[record_starts] = value_idx = np.nonzero(high_bits)[1]
    for byte in range(headers["high_bytes"].max()):
        mask = headers["high_bytes"][block_idx] > byte
        encoded[record_starts[mask] + 1 + byte] = (
            high_bits[block_idx[mask], value_idx[mask]] >> 8 * byte & 0xFF
        )
    return encoded, block_starts


def decode_blocks(encoded: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets `block_starts` into a flat array, 128 values per block."""
    block_starts = block_starts.astype(np.int64)
    headers = (
        encoded[block_starts[:, None] + np.arange(HEADER.itemsize)].view(HEADER).ravel()
    )
    deltas = np.zeros((len(block_starts), BLOCK_VALUES), "<u4")

    for width in np.unique(headers["width"]):
        same_width_idx = np.flatnonzero(headers["width"] == width)
        packed = encoded[
            block_starts[same_width_idx, None]
            + HEADER.itemsize
            + np.arange(_packed_bytes(width))
        ]
        bits = np.zeros((len(same_width_idx) * BLOCK_VALUES, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(
            len(bits), width
        )
        deltas[same_width_idx] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_VALUES)
        )

    block_idx, record_starts = _exception_starts(headers, block_starts)
    high_bits = np.zeros(len(record_starts), np.uint32)
    for byte in range(headers["high_bytes"].max(initial=0)):
        mask = headers["high_bytes"][block_idx] > byte
        high_bits[mask] |= (
            encoded[record_starts[mask] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_idx, encoded[record_starts]] |= (
        high_bits << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()
