import hashlib

import numpy as np
import pytest

from harrow.llm import phrase_dedup, suffix_dedup
from harrow.llm.exchange import by_id_range, decode_gaps, divisor_bytes, encode_gaps
from tests.llm.rows import frame, made_up_texts, words_of


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_gap_code_round_trip():
    rng = np.random.default_rng(1)
    for size, top in ((0, 2**63), (1, 2**63), (5000, 2**63), (5000, 6000), (3, 2**20)):
        keys = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        low = divisor_bytes(top, len(keys))
        assert (decode_gaps(encode_gaps(keys, low), len(keys), low) == keys).all()


def test_bundles_are_bounded_where_long_texts_are_neighbours(spark):
    rows = [(k, "x" * (10_000 if 300 <= k < 340 else 100)) for k in range(1000)]
    rows[700] = (700, "x" * 90_000)
    bundled, bundles = by_id_range(frame(spark, [*rows, (None, "x")]), "doc_id", "text", 50_000)
    sizes, ranges = {}, {}
    for r in bundled.select("doc_id", "text", "bundle").collect():
        sizes.setdefault(r.bundle, []).append(len(r.text))
        ranges.setdefault(r.bundle, []).append(-1 if r.doc_id is None else r.doc_id)
    assert all(sum(own) <= 50_000 or own == [90_000] for own in sizes.values())
    assert len(sizes) <= bundles <= 2 * sum(map(sum, sizes.values())) / 50_000
    in_order = [k for b in sorted(ranges) for k in sorted(ranges[b])]
    assert in_order == [*range(1000), -1]


@pytest.mark.parametrize("bundle_bytes", [4000, 1 << 20])
def test_repeated_passages_match_brute_force(spark, monkeypatch, bundle_bytes):
    monkeypatch.setattr(phrase_dedup, "BUNDLE_BYTES", bundle_bytes)
    rows, seen, expected = made_up_texts(), set(), {}
    for doc_id, text in rows:
        words, gone = words_of(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc_id] = (len(words), len(gone), sha(kept.encode()), kept)
    found = phrase_dedup.remove_repeated_passages(frame(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert sum(r.n_removed for r in found) > 100


@pytest.mark.parametrize("bundle_bytes", [4000, 1 << 20])
def test_repeated_strings_match_brute_force(spark, monkeypatch, bundle_bytes):
    monkeypatch.setattr(suffix_dedup, "BUNDLE_BYTES", bundle_bytes)
    rows, first, expected = made_up_texts(), {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), int(gone.sum()), spans, sha(kept), kept)
    found = suffix_dedup.remove_repeated_strings(frame(spark, rows)).collect()
    assert {r.doc_id: (*r[1:5], bytes(r.kept)) for r in found} == expected


def test_suffix_groups_are_exact():
    data = np.frombuffer(b"abcabcabdabcabcabd", np.uint8)
    starts = np.arange(10)
    groups = suffix_dedup.equal_suffixes(data, starts, 9).tolist()
    texts = [data[k : k + 9].tobytes() for k in starts]
    assert all((groups[a] == groups[b]) == (texts[a] == texts[b]) for a in starts for b in starts)


def test_empty_tables(spark):
    empty = frame(spark, made_up_texts()).limit(0)
    assert phrase_dedup.remove_repeated_passages(empty).count() == 0
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0
