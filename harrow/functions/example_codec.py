"""``Example`` protocol-buffer messages and TFRecord framing, for Arrow batches.

Wire layout (public protobuf encoding): an ``Example`` has field 1
``Features``, whose field 1 is a map entry per feature (key: field 1 string,
value: field 2 ``Feature``). A ``Feature`` holds one of bytes_list (1),
float_list (2) or int64_list (3), each with its values in field 1. Numbers are
written packed; the decoder accepts packed and unpacked numbers and any map
order.

A TFRecord is: payload length (uint64, little-endian), masked CRC32C of those 8
bytes, the payload, masked CRC32C of the payload.

Encoding and decoding work on whole batches: rows of short lists are put together, and
records of the usual layout taken apart, in a few NumPy passes for each feature. Long lists
are sliced, and records of any other layout decoded, one at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from harrow.functions.crc32c import crc32c_many, crc32c_short, mask, mask_one

INT64, FLOAT, BYTES = "int64", "float", "bytes"
_LIST_FIELD = {BYTES: 1, FLOAT: 2, INT64: 3}
# Bytes of a list above which slices are faster than NumPy's indexing, which takes eight bytes for each.
LONG_LIST = 64
# Fields of one message above which records are decoded one at a time.
MANY_FIELDS = 1000


class RecordError(ValueError):
    """A TFRecord file or Example payload is malformed."""


# -- varints ---------------------------------------------------------------------------------

def varint_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Varint bytes of int64 values (negatives as 10-byte two's complement) and per-value lengths."""
    u = values.astype(np.int64).view(np.uint64)
    lengths = np.ones(u.shape[0], dtype=np.int64)
    rest = u >> np.uint64(7)
    while rest.any():
        lengths += rest > 0
        rest = rest >> np.uint64(7)
    out = np.zeros(int(lengths.sum()), dtype=np.uint8)
    starts = np.cumsum(lengths) - lengths
    for k in range(10):
        m = lengths > k
        if not m.any():
            break
        byte = ((u[m] >> np.uint64(7 * k)) & np.uint64(0x7F)).astype(np.uint8)
        more = (lengths[m] > k + 1).astype(np.uint8) << np.uint8(7)
        out[starts[m] + k] = byte | more
    return out, lengths


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def varint_decode_packed(buf: bytes) -> np.ndarray:
    """All varints in a packed buffer, as int64."""
    a = np.frombuffer(buf, dtype=np.uint8)
    if a.size == 0:
        return np.zeros(0, dtype=np.int64)
    if a[-1] & 0x80:
        raise RecordError("truncated packed varint")
    ends = np.nonzero(a < 0x80)[0]
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts + 1
    if (lengths > 10).any():
        raise RecordError("varint longer than 10 bytes")
    shift = (np.arange(a.size) - np.repeat(starts, lengths)) * 7
    parts = (a & 0x7F).astype(np.uint64) << shift.astype(np.uint64)
    return np.bitwise_or.reduceat(parts, starts).view(np.int64)


def _read_varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        if pos >= end:
            raise RecordError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
        if shift > 63:
            raise RecordError("varint too long")


def _len_field(field: int, body: bytes) -> bytes:
    return _varint((field << 3) | 2) + _varint(len(body)) + body


# -- encoding --------------------------------------------------------------------------------

def encode_examples(
    n_rows: int,
    features: Sequence[tuple[str, str, np.ndarray, np.ndarray]],
) -> list[bytes]:
    """Example payloads for ``n_rows`` rows.

    ``features`` lists (name, kind, flat values, offsets) with offsets of length
    n_rows + 1 into the flat values, as in an Arrow list column. Names are
    written in sorted order.
    """
    per_feature = []
    for name, kind, flat, offsets in sorted(features, key=lambda f: f[0]):
        if kind == INT64:
            data, lengths = varint_encode(flat)
            byte_offsets = np.concatenate([[0], np.cumsum(lengths)])[offsets]
            raw = data.tobytes()
        elif kind == FLOAT:
            raw = np.asarray(flat, dtype="<f4").tobytes()
            byte_offsets = offsets * 4
        elif kind == BYTES:
            # Not packed: every value is a field of its own.
            values = [_len_field(1, v.encode("utf-8") if isinstance(v, str) else bytes(v)) for v in flat]
            raw = b"".join(values)
            byte_offsets = np.cumsum([0, *map(len, values)])[offsets]
        else:
            raise ValueError(f"unsupported feature kind {kind}")
        key = _len_field(1, name.encode("utf-8"))
        per_feature.append((key, kind, raw, byte_offsets))
    if sum(len(raw) for _, _, raw, _ in per_feature) <= LONG_LIST * n_rows * len(per_feature):
        return _short_examples(n_rows, per_feature)
    payloads = []
    for r in range(n_rows):
        entries = []
        for key, kind, raw, off in per_feature:
            values = raw[off[r] : off[r + 1]]
            values_list = _len_field(1, values) if values and kind != BYTES else values
            feature = _len_field(_LIST_FIELD[kind], values_list)
            entries.append(_len_field(1, key + _len_field(2, feature)))
        payloads.append(_len_field(1, b"".join(entries)))
    return payloads


def _joined(n_rows: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the bytes of all ``parts``, each given as its rows' bytes and their lengths."""
    lengths = sum((part[1] for part in parts), np.zeros(n_rows, dtype=np.int64))
    place = np.cumsum(lengths) - lengths
    out = np.empty(int(lengths.sum()), dtype=np.uint8)
    for data, sizes in parts:
        out[np.repeat(place - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(data))] = data
        place = place + sizes
    return out, lengths


def _short_examples(n_rows: int, per_feature: list) -> list[bytes]:
    """The payloads of ``encode_examples``, put together for all rows at once."""

    def field(head: bytes, part):
        # ``head`` ends with the tag whose length-delimited value is ``part``.
        tag = np.tile(np.frombuffer(head, dtype=np.uint8), n_rows), np.full(n_rows, len(head))
        return _joined(n_rows, [tag, varint_encode(part[1]), part])

    entries = []
    for key, kind, raw, offsets in per_feature:
        part = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
        if kind != BYTES:
            # An empty list has no packed field.
            filled = part[1] > 0
            size, width = varint_encode(part[1][filled])
            widths = np.zeros(n_rows, dtype=np.int64)
            widths[filled] = width
            part = _joined(n_rows, [(np.full(int(filled.sum()), 0x0A, np.uint8), filled.astype(np.int64)), (size, widths), part])
        feature = field(bytes([_LIST_FIELD[kind] << 3 | 2]), part)
        value = field(b"\x12", feature)
        entries.append(field(b"\x0a", _joined(n_rows, [(np.tile(np.frombuffer(key, np.uint8), n_rows), np.full(n_rows, len(key))), value])))
    data, lengths = field(b"\x0a", _joined(n_rows, entries))
    whole, ends = data.tobytes(), np.cumsum(lengths).tolist()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def frame_records(payloads: Sequence[bytes]) -> bytes:
    """TFRecord framing of the payloads, as one byte string."""
    if not payloads:
        return b""
    headers = [struct.pack("<Q", len(p)) for p in payloads]
    header_crc = mask(crc32c_many(headers))
    payload_crc = mask(crc32c_many(payloads))
    out = []
    for h, hc, p, pc in zip(headers, header_crc, payloads, payload_crc):
        out += [h, struct.pack("<I", int(hc)), p, struct.pack("<I", int(pc))]
    return b"".join(out)


# -- decoding --------------------------------------------------------------------------------

def split_records(data: bytes) -> list[bytes]:
    """Payloads of a TFRecord file; fails on a bad length or payload checksum, or a cut-off record."""
    pos, n = 0, len(data)
    headers, header_crcs, payloads, payload_crcs = [], [], [], []
    while pos < n:
        if pos + 12 > n:
            raise RecordError("cut-off record header")
        header = data[pos : pos + 8]
        (length,) = struct.unpack("<Q", header)
        (hcrc,) = struct.unpack("<I", data[pos + 8 : pos + 12])
        start = pos + 12
        if start + length + 4 > n:
            raise RecordError("cut-off record")
        headers.append(header)
        header_crcs.append(hcrc)
        payloads.append(data[start : start + length])
        payload_crcs.append(struct.unpack("<I", data[start + length : start + length + 4])[0])
        pos = start + length + 4
    if payloads:
        if (mask(crc32c_many(headers)) != np.array(header_crcs, dtype=np.uint32)).any():
            raise RecordError("bad length checksum")
        if (mask(crc32c_many(payloads)) != np.array(payload_crcs, dtype=np.uint32)).any():
            raise RecordError("bad payload checksum")
    return payloads


def iter_record_batches(stream, batch_records: int = 4096, max_batch_bytes: int = 64 << 20):
    """Payload batches from a TFRecord byte stream, read incrementally and checksum-verified.

    Memory holds at most one batch of records (bounded by count and bytes), not
    the whole file.
    """
    while True:
        payloads, payload_crcs, size = [], [], 0
        while len(payloads) < batch_records and size < max_batch_bytes:
            head = stream.read(12)
            if not head:
                break
            if len(head) < 12:
                raise RecordError("cut-off record header")
            # The length is trusted only after its own checksum, before reading the body.
            if mask_one(crc32c_short(head[:8])) != struct.unpack("<I", head[8:12])[0]:
                raise RecordError("bad length checksum")
            (length,) = struct.unpack("<Q", head[:8])
            body = stream.read(length + 4)
            if len(body) < length + 4:
                raise RecordError("cut-off record")
            payloads.append(body[:length])
            payload_crcs.append(struct.unpack("<I", body[length:])[0])
            size += length
        if not payloads:
            return
        if (mask(crc32c_many(payloads)) != np.array(payload_crcs, dtype=np.uint32)).any():
            raise RecordError("bad payload checksum")
        yield payloads


def _fields(buf: bytes, start: int, end: int):
    """(field number, wire type, value) for each field in buf[start:end]; LEN values as (s, e)."""
    pos = start
    while pos < end:
        tag, pos = _read_varint(buf, pos, end)
        field, wire = tag >> 3, tag & 7
        if wire == 0:
            value, pos = _read_varint(buf, pos, end)
        elif wire == 1:
            if pos + 8 > end:
                raise RecordError("truncated fixed64")
            value, pos = buf[pos : pos + 8], pos + 8
        elif wire == 2:
            length, pos = _read_varint(buf, pos, end)
            if pos + length > end:
                raise RecordError("truncated length-delimited field")
            value, pos = (pos, pos + length), pos + length
        elif wire == 5:
            if pos + 4 > end:
                raise RecordError("truncated fixed32")
            value, pos = buf[pos : pos + 4], pos + 4
        else:
            raise RecordError(f"unsupported wire type {wire}")
        yield field, wire, value


def _decode_list(buf: bytes, start: int, end: int, list_field: int):
    if list_field == 2:  # float_list
        chunks = []
        for field, wire, value in _fields(buf, start, end):
            if field != 1:
                continue
            if wire == 2:
                s, e = value
                if (e - s) % 4:
                    raise RecordError("packed floats not a multiple of 4 bytes")
                chunks.append(np.frombuffer(buf[s:e], dtype="<f4"))
            elif wire == 5:
                chunks.append(np.frombuffer(value, dtype="<f4"))
            else:
                raise RecordError("bad wire type in float_list")
        return np.concatenate(chunks).astype(np.float32) if chunks else np.zeros(0, np.float32)
    if list_field == 3:  # int64_list
        chunks = []
        for field, wire, value in _fields(buf, start, end):
            if field != 1:
                continue
            if wire == 2:
                s, e = value
                chunks.append(varint_decode_packed(buf[s:e]))
            elif wire == 0:
                chunks.append(np.array([value], dtype=np.uint64).view(np.int64))
            else:
                raise RecordError("bad wire type in int64_list")
        return np.concatenate(chunks) if chunks else np.zeros(0, np.int64)
    values = []  # bytes_list
    for field, wire, value in _fields(buf, start, end):
        if field == 1 and wire == 2:
            s, e = value
            values.append(buf[s:e])
    return values


def decode_example(payload: bytes) -> dict[str, object]:
    """Feature name to value array (int64, float32) or list of bytes."""
    out: dict[str, object] = {}
    for field, wire, value in _fields(payload, 0, len(payload)):
        if field != 1 or wire != 2:
            continue
        fs, fe = value
        for efield, ewire, evalue in _fields(payload, fs, fe):
            if efield != 1 or ewire != 2:
                continue
            name, feature = None, None
            for kfield, kwire, kvalue in _fields(payload, evalue[0], evalue[1]):
                if kfield == 1 and kwire == 2:
                    name = payload[kvalue[0] : kvalue[1]].decode("utf-8")
                elif kfield == 2 and kwire == 2:
                    feature = kvalue
            if name is None:
                raise RecordError("feature without a name")
            decoded = None
            if feature is not None:
                for lfield, lwire, lvalue in _fields(payload, feature[0], feature[1]):
                    if lwire == 2 and lfield in (1, 2, 3):
                        decoded = _decode_list(payload, lvalue[0], lvalue[1], lfield)
            out[name] = decoded
    return out


# -- decoding whole batches ------------------------------------------------------------------

class _OtherLayout(Exception):
    """Some record of a batch is not laid out as usual, or is malformed."""


def _need(usual) -> None:
    if not usual:
        raise _OtherLayout


def _nested(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """(message, field, start, end) of all fields of the messages in ``buf``, which must be length-delimited."""
    found = [(np.zeros(0, np.int64),) * 4]
    message, pos, end = np.arange(len(starts)), starts, ends
    while (live := pos < end).any():
        message, pos, end = message[live], pos[live], end[live]
        tag = buf[pos]
        _need(((tag & 0x87) == 2).all() and len(found) <= MANY_FIELDS)
        length, begin, shift = np.zeros(len(pos), np.int64), pos + 1, 0
        more = np.arange(len(pos))
        while len(more):
            _need(shift <= 28)
            byte = buf[begin[more]].astype(np.int64)
            length[more] |= (byte & 0x7F) << shift
            begin[more] += 1
            more, shift = more[byte >= 0x80], shift + 7
        pos = begin + length
        _need((pos <= end).all())
        found.append((message, tag >> 3, begin, pos))
    return [np.concatenate(part) for part in zip(*found)]


def _one_each(n: int, message: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Start and end of the only field of every message."""
    _need(len(message) == n and (np.bincount(message, minlength=n) == 1).all())
    order = np.argsort(message)
    return starts[order], ends[order]


def _spans(data: bytes, buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another."""
    lengths = ends - starts
    total = int(lengths.sum())
    if total > LONG_LIST * len(starts):
        return np.frombuffer(b"".join([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]), dtype=np.uint8)
    return buf[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)]


def _values(data: bytes, buf: np.ndarray, kind: str, starts: np.ndarray, ends: np.ndarray):
    """How many values each list has, and the values of all lists."""
    owner, field, start, end = _nested(buf, starts, ends)
    _need((field == 1).all())
    order = np.argsort(owner, kind="stable")
    owner, start, end = owner[order], start[order], end[order]
    raw, size = _spans(data, buf, start, end), end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    if kind == BYTES:
        count = np.ones(len(owner), dtype=np.int64)
        values = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])
    elif kind == FLOAT:
        _need((size % 4 == 0).all())
        count, values = size // 4, raw.view("<f4")
    else:
        _need((buf[end[size > 0] - 1] < 0x80).all())
        count, values = np.diff(np.concatenate([[0], np.cumsum(raw < 0x80)])[offsets]), varint_decode_packed(raw)
    return np.bincount(owner, weights=count, minlength=len(starts)).astype(np.int64), values


def decode_columns(payloads: Sequence[bytes], kinds: dict[str, str]):
    """For each feature of ``kinds``: which records have it, the lengths of their lists, and all values.

    Values are an int64 or float32 array or an Arrow array of binary. Returns None when some
    record has another layout than numbers packed and every name once, or is malformed:
    ``decode_example`` then decodes it or says what is wrong.
    """
    data = b"".join([*payloads, bytes(16)])
    buf = np.frombuffer(data, dtype=np.uint8)
    ends = np.cumsum([len(p) for p in payloads])
    try:
        message, field, start, end = _nested(buf, np.concatenate([[0], ends[:-1]]), ends)
        _need((field == 1).all())
        start, end = _one_each(len(payloads), message, start, end)
        record, field, start, end = _nested(buf, start, end)
        _need((field == 1).all())
        n = len(record)
        entry, field, start, end = _nested(buf, start, end)
        _need(((field == 1) | (field == 2)).all())
        key, key_end = _one_each(n, *(x[field == 1] for x in (entry, start, end)))
        entry, field, start, end = _nested(buf, *_one_each(n, *(x[field == 2] for x in (entry, start, end))))
        start, end = _one_each(n, entry, start, end)
        field = field[np.argsort(entry)]
        out = {}
        for name, kind in kinds.items():
            wanted = np.frombuffer(name.encode("utf-8"), dtype=np.uint8)
            own = np.flatnonzero(key_end - key == len(wanted))
            own = own[(buf[key[own][:, None] + np.arange(len(wanted))] == wanted).all(axis=1)]
            own = own[np.argsort(record[own])]
            has = np.bincount(record[own], minlength=len(payloads))
            _need((has <= 1).all() and (field[own] == _LIST_FIELD[kind]).all())
            out[name] = (has == 1, *_values(data, buf, kind, start[own], end[own]))
        return out
    except _OtherLayout:
        return None
