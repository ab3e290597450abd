import math
from collections import Counter

import numpy as np
import pyarrow as pa

from harrow.llm import latent_states as hmm
from tests.llm.rows import frame, made_up_texts, words_of


def lower_words(text):
    return words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def random_parameters(states, seed=3):
    rng = np.random.default_rng(seed)
    share = lambda a, axis=-1: a / a.sum(axis=axis, keepdims=True)
    return hmm.Parameters(
        share(rng.random(states)), share(rng.random(states)), share(rng.random((states, states))),
        share(rng.random((hmm.CLASSES + 1, states)), 0),
    )


def forward(p, classes):
    """The textbook recursion, one token after the other."""
    state, log = p.start, 0.0
    for k, c in enumerate(classes):
        state = (state if k == 0 else state @ p.move) * p.emit[c]
        log += math.log(state.sum())
        state = state / state.sum()
    return log


def test_likelihoods_match_the_plain_recursion():
    texts = [t for _, t in made_up_texts()]
    p = random_parameters(3)
    for tokens in hmm.tokens_of(pa.array(texts)):
        found = hmm.log_likelihoods(p, tokens)
        expected = [forward(p, tokens.classes[a:b]) for a, b in zip(tokens.rows, tokens.rows[1:])]
        assert np.allclose(found, expected, rtol=1e-12)
        assert np.diff(tokens.rows).max() > 50 * hmm.STRETCH


def test_expected_counts_match_a_sum_over_all_paths():
    p = random_parameters(2)
    (tokens,) = hmm.tokens_of(pa.array(["a b a c"]))
    start, move, emit, whole = np.zeros(2), np.zeros((2, 2)), np.zeros((hmm.CLASSES + 1, 2)), 0.0
    for path in np.ndindex(*[2] * len(tokens.classes)):
        weight = p.start[path[0]] * np.prod([p.move[i, j] for i, j in zip(path, path[1:])])
        weight *= np.prod([p.emit[c, s] for c, s in zip(tokens.classes, path)])
        whole += weight
        start[path[0]] += weight
        for i, j in zip(path, path[1:]):
            move[i, j] += weight
        for c, s in zip(tokens.classes, path):
            emit[c, s] += weight
    found = hmm.expected_counts(p, tokens)
    for a, b in zip(found, [start, np.zeros(2), move, emit]):
        assert np.allclose(a, b / whole)


def test_rounds_never_lower_the_likelihood():
    (tokens,) = hmm.tokens_of(pa.array(["x y x y x x", "z z w z", "x y", ""] * 5))
    p, before = random_parameters(3), -math.inf
    for _ in range(8):
        now = hmm.log_likelihoods(p, tokens).sum()
        assert now >= before - 1e-9
        before = now
        e = hmm.expected_counts(p, tokens)
        share = lambda a, axis=-1: a / a.sum(axis=axis, keepdims=True)
        p = hmm.Parameters(share(e.start), p.later, share(e.move), share(e.emit, 0))


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hmm, "BUNDLE_BYTES", 20_000)
    rows = made_up_texts()
    rows += [(3, "repeated id"), (None, "no id"), (None, "no id")]
    train = [t for k, (_, t) in enumerate(rows) if k % 3]
    model = hmm.fit(frame(spark, [r for k, r in enumerate(rows) if k % 3]), states=3)
    counts = Counter(w for t in train for w in lower_words(t))
    assert {bytes(r.word).decode(): r.n for r in model.counts.collect()} == counts
    total, distinct = sum(counts.values()) + len(train), len(counts) + 1
    assert model.train_tokens == total
    found = hmm.score_texts(frame(spark, rows), model).collect()
    by_text = {}
    for doc_id, text in rows:
        words = lower_words(text)
        seen = [counts[w] for w in words] + [len(train)]
        (tokens,) = hmm.tokens_of(pa.array([text], pa.string()))
        c = tokens.classes[:-1]
        within = (np.array(seen[:-1]) + 0.5) / (model.class_tokens[c] + 0.5 * (model.class_words[c] + 1))
        base = sum(math.log10((n + 0.5) / (total + 0.5 * (distinct + 1))) for n in seen)
        score = forward(model.parameters, tokens.classes) / math.log(10) + np.log10(within).sum()
        by_text.setdefault(doc_id, []).append((len(seen), sum(n > 0 for n in seen), round(base, 6), round(score, 6)))
    got = {}
    for r in found:
        got.setdefault(r.doc_id, []).append((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in by_text.items()}


def test_states_learn_what_words_go_together(spark):
    """Made-up texts in two vocabularies: held-out ones score higher than by single words."""
    rng = np.random.default_rng(1)
    texts = [(k, " ".join(f"{'ab'[k % 2]}{w}" for w in rng.integers(0, 40, 30))) for k in range(1200)]
    model = hmm.fit(frame(spark, texts[:1000]), states=4)
    held_out = hmm.score_texts(frame(spark, texts[1000:]), model).collect()
    # Knowing the vocabulary saves log10(2) for each word.
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.8 * math.log10(2)


def test_no_training_texts_and_no_texts(spark):
    empty = frame(spark, [(1, "a")]).limit(0)
    model = hmm.fit(empty)
    (row,) = hmm.score_texts(frame(spark, [(1, None)]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (1, 0, 0.0) and math.isfinite(row.score)
    assert hmm.score_texts(empty, model).count() == 0
