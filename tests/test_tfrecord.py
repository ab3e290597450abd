import os
import struct
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from harrow.functions.crc32c import crc32c, crc32c_many, mask
from harrow.functions.example_codec import (
    BYTES,
    FLOAT,
    INT64,
    RecordError,
    decode_columns,
    decode_example,
    encode_examples,
    frame_records,
    split_records,
)
from harrow.plans import export_jobs as ej
from harrow.plans.ratings_preparation import SPARSE_ROW_SCHEMA
from harrow.sources import tfrecord
from harrow.sources.tfrecord import read_tfrecords, write_tfrecords
from tests.oracle import assert_same, duck

GOLDEN_PAYLOAD = (
    "0a3a0a110a07696e646963657312061a040a020a140a0d0a046b65797312051a030a01010a160a0676616c7565"
    "73120c120a0a080000804000006040"
)


def _first_row_features():
    return [
        ("keys", INT64, np.array([1]), np.array([0, 1])),
        ("indices", INT64, np.array([10, 20]), np.array([0, 2])),
        ("values", FLOAT, np.array([4.0, 3.5], np.float32), np.array([0, 2])),
    ]


def test_crc32c_known_value():
    assert crc32c(b"123456789") == 0xE3069283
    assert crc32c(b"") == 0


def test_golden_bytes():
    payload = encode_examples(1, _first_row_features())[0]
    assert payload.hex() == GOLDEN_PAYLOAD
    record = frame_records([payload])
    assert record[:8].hex() == "3c00000000000000"
    assert record[8:12].hex() == "c8b7a352"
    assert record[-4:].hex() == "5930efeb"


def _tag(field, wire):
    return bytes([(field << 3) | wire])


def _ld(field, body):
    return _tag(field, 2) + bytes([len(body)]) + body


def test_decoder_accepts_unpacked_numbers_and_any_order():
    # int64 values written one varint at a time (wire type 0), floats as fixed32 (wire type 5),
    # and the map entries in reverse name order.
    ints = _tag(1, 0) + bytes([5]) + _tag(1, 0) + bytes([7])
    floats = _tag(1, 5) + struct.pack("<f", 1.5) + _tag(1, 5) + struct.pack("<f", -2.0)
    entries = _ld(1, _ld(1, b"values") + _ld(2, _ld(2, floats))) + _ld(1, _ld(1, b"indices") + _ld(2, _ld(3, ints)))
    decoded = decode_example(_ld(1, entries))
    assert decoded["indices"].tolist() == [5, 7]
    assert decoded["values"].tolist() == [1.5, -2.0]


def test_negative_and_empty_lists_round_trip():
    feats = [
        ("keys", INT64, np.array([-3, 2**40]), np.array([0, 1, 2])),
        ("values", FLOAT, np.array([], np.float32), np.array([0, 0, 0])),
    ]
    payloads = split_records(frame_records(encode_examples(2, feats)))
    rows = [decode_example(p) for p in payloads]
    assert rows[0]["keys"].tolist() == [-3] and rows[1]["keys"].tolist() == [2**40]
    assert rows[0]["values"].tolist() == [] and rows[1]["values"].tolist() == []


def test_corrupted_records_fail():
    record = frame_records(encode_examples(1, _first_row_features()))
    assert split_records(b"") == []
    with pytest.raises(RecordError):
        split_records(record[:-1])
    with pytest.raises(RecordError):
        split_records(record[:10])
    bad_payload = bytearray(record)
    bad_payload[20] ^= 0xFF
    with pytest.raises(RecordError, match="payload"):
        split_records(bytes(bad_payload))
    bad_length = bytearray(record)
    bad_length[9] ^= 0xFF
    with pytest.raises(RecordError, match="length"):
        split_records(bytes(bad_length))


def test_vectorised_crc_matches_bytewise():
    rng = np.random.default_rng(7)
    msgs = [rng.integers(0, 256, size=int(n), dtype=np.uint8).tobytes() for n in rng.integers(0, 90, size=200)]
    from harrow.functions.crc32c import T0

    def slow(b):
        c = 0xFFFFFFFF
        for x in b:
            c = (c >> 8) ^ int(T0[(c ^ x) & 0xFF])
        return c ^ 0xFFFFFFFF

    assert [int(x) for x in crc32c_many(msgs)] == [slow(m) for m in msgs]
    assert int(mask(np.array([0], np.uint32))[0]) == 0xA282EAD8


def test_source_reads_empty_file_and_fails_on_corruption(spark, scratch):
    empty_dir = os.path.join(scratch, "empty")
    os.makedirs(empty_dir)
    open(os.path.join(empty_dir, "a.tfrecords"), "wb").close()
    assert read_tfrecords(spark, empty_dir, SPARSE_ROW_SCHEMA).count() == 0
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    record = bytearray(frame_records(encode_examples(1, _first_row_features())))
    record[-1] ^= 0x01
    open(os.path.join(bad_dir, "b.tfrecords"), "wb").write(bytes(record))
    with pytest.raises(Exception, match="checksum"):
        read_tfrecords(spark, bad_dir, SPARSE_ROW_SCHEMA).collect()


def test_sink_publishes_only_committed_shards(spark, scratch):
    df = spark.createDataFrame(
        [([1], [10, 20], [4.0, 3.5]), ([2], [], []), ([-5], [3], [0.1])], SPARSE_ROW_SCHEMA
    ).repartition(3)
    out = os.path.join(scratch, "rows")
    write_tfrecords(df, out)
    names = os.listdir(out)
    assert names and all(n.endswith(".tfrecords") for n in names)
    back = read_tfrecords(spark, out, SPARSE_ROW_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_exports_match_items_per_user(spark, sf001):
    con = duck(sf001)
    assert_same(ej.sparse_rows_text_export(spark, sf001), con, ej.SPARSE_ROWS_EXPORT_SQL)
    assert_same(ej.sparse_rows_tfrecord_export(spark, sf001), con, ej.SPARSE_ROWS_EXPORT_SQL)


def test_streamed_reading_matches_whole_file(scratch):
    import io

    from harrow.functions.example_codec import iter_record_batches

    feats = [("keys", INT64, np.arange(50), np.arange(51))]
    data = frame_records(encode_examples(50, feats))
    batches = list(iter_record_batches(io.BytesIO(data), batch_records=7))
    assert [len(b) for b in batches] == [7] * 7 + [1]
    assert [p for b in batches for p in b] == split_records(data)
    with pytest.raises(RecordError):
        list(iter_record_batches(io.BytesIO(data[:-3]), batch_records=7))


def test_corrupted_length_is_caught_before_reading(scratch):
    import io

    from harrow.functions.example_codec import iter_record_batches

    data = bytearray(frame_records(encode_examples(1, _first_row_features())))
    data[7] = 0x7F  # a length near 2^63, made up for the test
    with pytest.raises(RecordError, match="length"):
        list(iter_record_batches(io.BytesIO(bytes(data))))


def test_ratings_preparation_oracle(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert_same(ej.ratings_preparation(spark, d), duck(d), ej.RATINGS_PREPARATION_SQL)


def test_large_files_are_read_in_parts(spark, scratch):
    rows = spark.range(0, 60_000, 1, 1).select(F.array("id").alias("keys"), F.sequence(F.lit(0), F.col("id") % 9).alias("indices"))
    write_tfrecords(rows, scratch, split_bytes=500_000)
    read = lambda: read_tfrecords(spark, scratch, rows.schema, split_bytes=500_000)
    (name,) = [f for f in os.listdir(scratch) if f.endswith(".tfrecords")]
    parts = read().rdd.getNumPartitions()
    assert parts >= 3
    assert read_tfrecords(spark, scratch, rows.schema).rdd.getNumPartitions() == 1
    assert read().exceptAll(rows).count() == 0 and read().count() == 60_000
    assert read().groupBy(F.spark_partition_id()).count().count() == parts

    # An index that belongs to a longer file is not used, nor one that is missing.
    index = tfrecord.index_path(f"{scratch}/{name}")
    with open(index) as file:
        text = file.read()
    with open(index, "w") as file:
        file.write(text.replace('"bytes": ', '"bytes": 9'))
    assert read().rdd.getNumPartitions() == 1 and read().count() == 60_000
    os.remove(index)
    assert read().rdd.getNumPartitions() == 1 and read().count() == 60_000


def test_batches_of_records_take_no_more_calls_for_more_rows():
    rng = np.random.default_rng(5)

    def features(n):
        offsets = np.concatenate([[0], np.cumsum(rng.integers(0, 4, n))])
        total = offsets[-1]
        texts = np.array(["", "é", "ab" * 70], dtype=object)[rng.integers(0, 3, total)]
        return [("i", INT64, rng.integers(-(2**62), 2**62, total), offsets), ("f", FLOAT, rng.random(total, np.float32), offsets), ("s", BYTES, texts, offsets)]

    calls = {}
    for n in (20, 2000):
        profile, rows = [], features(n)
        sys.setprofile(lambda frame, event, arg: profile.append(frame.f_code.co_name) if event == "call" else None)
        try:
            payloads = encode_examples(n, rows[:2])
            columns = decode_columns(payloads, {"i": INT64, "f": FLOAT})
        finally:
            sys.setprofile(None)
        calls[n] = len(profile)
        payloads = encode_examples(n, rows)
        columns = decode_columns(payloads, {"i": INT64, "f": FLOAT, "s": BYTES, "none": INT64})
        single = [decode_example(p) for p in payloads]
        for name in ("i", "f", "s"):
            has, lengths, values = columns[name]
            assert has.all() and lengths.tolist() == [len(d[name]) for d in single]
            values = values.to_pylist() if name == "s" else values.tolist()
            assert values == [v for d in single for v in d[name]]
        assert not columns["none"][0].any()
    assert calls[2000] < 2 * calls[20]
    # Records of another layout, or cut off, are left to the decoder of single records.
    assert decode_columns([*payloads, b""], {"i": INT64}) is None and decode_columns([payloads[0][:-1]], {"i": INT64}) is None
