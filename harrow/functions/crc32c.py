"""CRC32C (Castagnoli) of many byte strings at once, vectorised with NumPy.

The raw CRC (zero initial register, no final xor) is linear over GF(2), and
leading zero bytes do not change it. Each message is therefore left-padded to
whole 16-byte blocks; every block's CRC comes from 16 table lookups done for
all blocks of all messages together; each block is then shifted to its
distance from the message end by applying precomputed powers of the zero-byte
map (one pass per bit of the distance), and the blocks of a message are
xor-reduced. The standard initial value and final xor are added last.

Used by the TFRecord reader and writer inside Arrow-batch tasks, where a
per-byte Python loop would dominate the run time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

POLY = 0x82F63B78  # CRC32C, reflected
BLOCK = 16
MASK_DELTA = 0xA282EAD8  # added when masking a CRC in TFRecord framing


def _byte_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for b in range(256):
        c = b
        for _ in range(8):
            c = (c >> 1) ^ POLY if c & 1 else c >> 1
        table[b] = c
    return table


T0 = _byte_table()


def _zero_byte(v: np.ndarray) -> np.ndarray:
    """The register after feeding one zero byte."""
    return (v >> np.uint32(8)) ^ T0[v & np.uint32(0xFF)]


class _LinearMap:
    """A 32x32 GF(2) matrix applied through four byte lookup tables."""

    _BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(bool)

    def __init__(self, images: np.ndarray):
        self.images = images.astype(np.uint32)
        self.lut = np.zeros((4, 256), dtype=np.uint32)
        for j in range(4):
            vals = np.where(self._BITS, self.images[None, 8 * j : 8 * j + 8], np.uint32(0))
            self.lut[j] = np.bitwise_xor.reduce(vals, axis=1)

    def __call__(self, v: np.ndarray) -> np.ndarray:
        v = v.astype(np.uint32)
        return (
            self.lut[0][v & 0xFF]
            ^ self.lut[1][(v >> 8) & 0xFF]
            ^ self.lut[2][(v >> 16) & 0xFF]
            ^ self.lut[3][v >> 24]
        )

    def squared(self) -> "_LinearMap":
        return _LinearMap(self(self.images))


_UNIT = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
# _POW[t] feeds 2**t zero bytes.
_POW = [_LinearMap(_zero_byte(_UNIT))]
for _ in range(63):
    _POW.append(_POW[-1].squared())
# _TB[j][b]: raw CRC of byte b followed by j zero bytes.
_TB = [T0]
for _ in range(BLOCK - 1):
    _TB.append(_zero_byte(_TB[-1]))
_BLOCK_SHIFT = 4  # 2**4 == BLOCK


def _shift(values: np.ndarray, zero_bytes: np.ndarray, scale_bits: int = 0) -> np.ndarray:
    """Feed ``zero_bytes * 2**scale_bits`` zero bytes into each register value."""
    out = values.copy()
    t = 0
    d = zero_bytes.astype(np.int64)
    while (d >> t).any():
        m = ((d >> t) & 1).astype(bool)
        if m.any():
            out[m] = _POW[t + scale_bits](out[m])
        t += 1
    return out


def crc32c_many(messages: Sequence[bytes]) -> np.ndarray:
    """CRC32C of every message, as uint32."""
    n = len(messages)
    if n == 0:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.fromiter((len(m) for m in messages), dtype=np.int64, count=n)
    n_blocks = (lengths + BLOCK - 1) // BLOCK
    total_blocks = int(n_blocks.sum())
    raw = np.zeros(n, dtype=np.uint32)
    if total_blocks:
        data = np.frombuffer(b"".join(messages), dtype=np.uint8)
        region = n_blocks * BLOCK
        dest_start = np.cumsum(region) - region + (region - lengths)
        src_start = np.cumsum(lengths) - lengths
        buf = np.zeros(total_blocks * BLOCK, dtype=np.uint8)
        buf[np.repeat(dest_start - src_start, lengths) + np.arange(data.size)] = data
        blocks = buf.reshape(total_blocks, BLOCK)
        c = np.zeros(total_blocks, dtype=np.uint32)
        for i in range(BLOCK):
            c ^= _TB[BLOCK - 1 - i][blocks[:, i]]
        first = np.cumsum(n_blocks) - n_blocks
        distance = np.repeat(n_blocks - 1, n_blocks) - (np.arange(total_blocks) - np.repeat(first, n_blocks))
        c = _shift(c, distance, _BLOCK_SHIFT)
        nonempty = n_blocks > 0
        raw[nonempty] = np.bitwise_xor.reduceat(c, first[nonempty])
    init = _shift(np.full(n, 0xFFFFFFFF, dtype=np.uint32), lengths)
    return raw ^ init ^ np.uint32(0xFFFFFFFF)


def crc32c(message: bytes) -> int:
    return int(crc32c_many([message])[0])


_T0_LIST = [int(x) for x in T0]


def crc32c_short(message: bytes) -> int:
    """CRC32C of a few bytes (such as a record header) with a plain table loop."""
    c = 0xFFFFFFFF
    for b in message:
        c = (c >> 8) ^ _T0_LIST[(c ^ b) & 0xFF]
    return c ^ 0xFFFFFFFF


def mask_one(crc: int) -> int:
    return ((((crc >> 15) | (crc << 17)) & 0xFFFFFFFF) + MASK_DELTA) & 0xFFFFFFFF


def mask(crc: np.ndarray) -> np.ndarray:
    """TFRecord's masked CRC: rotate right by 15 bits and add a constant, modulo 2^32."""
    c = crc.astype(np.uint64)
    rotated = ((c >> np.uint64(15)) | (c << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
