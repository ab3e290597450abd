import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest

from harrow.llm import phrase_mining
from harrow.llm.phrase_mining import collocations

SCHEMA = "text string, lang string, phrase string, block long, n long, score double"


def brute_collocations(rows, max_words, min_count, percent, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(
                len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in candidates.items()
            ):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = ["New", "york", "été", "city", "the", "of", "a", "日本", "x1", "it's"] + [f"w{k}" for k in range(12)]
    texts = []
    for k in range(90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(6)]
        parts[k % 6] += " New  York\tcity the"
        texts.append(("".join(p + rng.choice([". ", "\n", ", ", "!", "  ", ": "]) for p in parts), rng.choice(["en", "en", "de", None])))
    texts += [("the " * 3000, "en"), (None, "en"), ("", "fr"), (" \t.. ", "fr"), ("und too", "und"), texts[0], texts[0]]
    return texts


@pytest.mark.parametrize("max_words, top, block_bytes", [(3, 2000, 8 << 20), (3, 7, 500), (4, 2000, 2000)])
def test_collocations_match_brute_force(spark, monkeypatch, max_words, top, block_bytes):
    monkeypatch.setattr(phrase_mining._words, "__defaults__", (block_bytes,))
    monkeypatch.setattr(phrase_mining, "RANGE_KEYS", block_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, "p", 1, 2, 0.5) for t, lang in rows], SCHEMA).repartition(3)
    found = collocations(docs, max_words=max_words, top=top).collect()
    expected = brute_collocations(rows, max_words, 10, 50, top)
    assert sorted(map(tuple, found)) == expected
    assert {r.lang for r in found} == {"en", "de", "und"} and any(r.phrase.count(" ") > 1 for r in found)


def test_texts_without_phrases(spark):
    docs = spark.createDataFrame([("a b c", "en", "", 0, 0, 0.0)], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0


def test_a_block_of_words_takes_little_memory_beside_its_text(monkeypatch):
    monkeypatch.setattr(phrase_mining, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    size = 4 << 20
    text = ("some words, and others that follow them. " * (size // 41 + 1))[:size]
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    tracemalloc.start()
    blocks = sum(1 for _ in phrase_mining._words([batch], size))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert blocks == 1 and peak < 25 * size
