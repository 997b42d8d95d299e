"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of `BLOCK_VALUES`, with the following little-endian layout:

    base         u32  the block's minimum, which is subtracted from every value
    width        u8   bits per value, enough for the chosen percentile of the block
    exceptions   u8   the number of values that need more bits
    patch_bytes  u8   bytes used to store the high bits of each exception
    values            the low ``width`` bits of every value, least significant first
    patches           for each exception, its position as u8 followed by its high bits

The last block is padded with its minimum. An index of block offsets allows random access.
"""

import math

import numpy as np

from ledgerflow.llm import ragged

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8
_BLOCKS_PER_BATCH = 2048


def encode(values: np.ndarray, percentile: float = 0.95) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte offsets, including the final end offset."""
    batch_size = _BLOCKS_PER_BATCH * BLOCK_VALUES
    batches = [
        _encode(values[i : i + batch_size], percentile)
        for i in range(0, len(values), batch_size)
    ]
    sizes = np.concatenate([sizes for _, sizes in batches] or [np.empty(0, np.int64)])
    return b"".join(data for data, _ in batches), ragged.lengths_to_offsets(sizes)


def decode(data: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the values at positions ``[start, stop)``, decoding only the blocks that hold them."""
    block_offsets = offsets[
        start // BLOCK_VALUES : math.ceil(stop / BLOCK_VALUES)
    ].astype(np.int64)
    values = np.empty((len(block_offsets), BLOCK_VALUES), "<u4")
    for i in range(0, len(block_offsets), _BLOCKS_PER_BATCH):
        values[i : i + _BLOCKS_PER_BATCH] = _decode(
            data, block_offsets[i : i + _BLOCKS_PER_BATCH]
        )
    return values.ravel()[start % BLOCK_VALUES :][: stop - start]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _rows(offsets: np.ndarray, length: int) -> np.ndarray:
    return offsets[:, None] + np.arange(length)


def _encode(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    pad_value = values[-(len(values) % BLOCK_VALUES) :].min()
    padded = np.pad(values, (0, -len(values) % BLOCK_VALUES), constant_values=pad_value)
    blocks = padded.astype("<u4").reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    widths = _bit_length(
        sorted_blocks[:, max(math.ceil(percentile * BLOCK_VALUES) - 1, 0)] - bases
    )
    patch_bytes = (_bit_length(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    deltas = blocks - bases[:, None]
    high_bits = deltas >> widths[:, None]
    block_ids, positions = np.nonzero(high_bits)
    exception_counts = np.bincount(block_ids, minlength=len(blocks))

    packed_sizes = widths * _BYTES_PER_BIT
    patch_sizes = exception_counts * (1 + patch_bytes)
    sizes = _HEADER_DTYPE.itemsize + packed_sizes + patch_sizes
    offsets = ragged.lengths_to_offsets(sizes)[:-1]
    body_offsets = offsets + _HEADER_DTYPE.itemsize
    data = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, patch_bytes], _HEADER_DTYPE
    )
    data[_rows(offsets, _HEADER_DTYPE.itemsize).ravel()] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    for width in np.unique(widths[widths > 0]):
        bits = np.unpackbits(deltas[widths == width].view(np.uint8), bitorder="little")
        packed = np.packbits(bits.reshape(-1, 32)[:, :width], bitorder="little")
        data[_rows(body_offsets[widths == width], width * _BYTES_PER_BIT).ravel()] = (
            packed
        )
    patches = (
        (high_bits[block_ids, positions] << 8 | positions).astype("<u8").view(np.uint8)
    )
    byte_mask = (np.arange(8) <= patch_bytes[block_ids, None]).ravel()
    data[ragged.concat_ranges(body_offsets + packed_sizes, patch_sizes)] = patches[
        byte_mask
    ]
    return data.tobytes(), sizes


def _decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    headers = data[_rows(offsets, _HEADER_DTYPE.itemsize).ravel()].view(_HEADER_DTYPE)
    widths, exception_counts, patch_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    body_offsets = offsets + _HEADER_DTYPE.itemsize
    deltas = np.zeros((len(offsets), BLOCK_VALUES), "<u4")
    for width in np.unique(widths[widths > 0]):
        packed = data[_rows(body_offsets[widths == width], width * _BYTES_PER_BIT)]
        bits = np.zeros((len(packed) * BLOCK_VALUES, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        unpacked = np.packbits(bits, bitorder="little").view("<u4")
        deltas[widths == width] = unpacked.reshape(-1, BLOCK_VALUES)

    block_ids = ragged.parent_indices(exception_counts)
    patch_indices = ragged.concat_ranges(
        body_offsets + widths * _BYTES_PER_BIT, exception_counts * (1 + patch_bytes)
    )
    patches = np.zeros((len(block_ids), 8), np.uint8)
    patches[np.arange(8) <= patch_bytes[block_ids, None]] = data[patch_indices]
    patches = patches.view("<i8").ravel()
    deltas[block_ids, patches & 0xFF] |= (patches >> 8 << widths[block_ids]).astype(
        np.uint32
    )
    return deltas + headers["base"][:, None]
