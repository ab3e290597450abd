import hashlib
import re

import numpy as np
import xxhash

from harrow.llm.exact_dedup import exact_duplicates
from harrow.llm.simhash_dedup import simhash_groups, trie_classes
from tests.llm.rows import frame, made_up_texts, words_of


def test_exact_duplicates_match_brute_force(spark):
    rows, groups = made_up_texts(), {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            expected[doc_id] = (keep, len(members), keep == doc_id, hashlib.sha256(text.encode()).hexdigest())
    found = exact_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert max(r.group_size for r in found) == 3
    assert exact_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "ab"), (2, "c"), (None, "d")]
    found = sorted(map(tuple, exact_duplicates(frame(spark, rows)).drop("text_sha256").collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True), (None, 1, 3, False), (None, None, 1, True)]


def brute_fingerprint(text):
    words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rows = made_up_texts()
    long = dict(rows)[9]
    rows += [(100 + k, long.replace(f"w{k} ", "changed ", 3)) for k in range(6)]
    prints = {doc_id: brute_fingerprint(text) for doc_id, text in rows}
    component = {d: d for d in prints}
    for _ in prints:
        component = {
            d: min(component[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 4) for d in prints
        }
    found = simhash_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        d: (f"{prints[d]:016x}", component[d]) for d in prints
    }
    assert simhash_groups(frame(spark, rows).limit(0)).count() == 0


def test_trie_finds_all_classes_of_a_dense_cluster():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 51, (2000, 3)).astype(np.uint64), axis=1)
    keys = np.unique(np.concatenate([centre ^ flips, rng.integers(0, 2**63, 500, dtype=np.uint64)]))
    labels, expected = trie_classes(keys, 13, 4), np.arange(len(keys))
    near = (np.bitwise_count(keys[:, None] ^ keys) <= 4) & ((keys[:, None] >> np.uint64(51)) == (keys >> np.uint64(51)))
    while True:
        lower = np.where(near, expected, len(keys)).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower
    assert (labels == expected).all()
