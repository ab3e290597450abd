import numpy as np

from harrow.operators import topk


def test_blocks_of_items_and_parts_of_users(spark, monkeypatch):
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(70, 4)), rng.normal(size=(300, 4))
    items[7] = items[5]  # A tie: the smaller id comes first.
    frame = lambda rows: spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "id long, features array<double>")
    scores = topk.exact_scores(np.repeat(users, 300, axis=0), np.tile(items, (70, 1))).reshape(70, 300)
    want = {(u, r + 1, int(i)) for u in range(70) for r, i in enumerate(np.lexsort((np.arange(300), -scores[u]))[:10])}
    for block_bytes in (1 << 20, 1500):
        monkeypatch.setattr(topk, "BLOCK_BYTES", block_bytes)
        exact = {(r.user_id, r.rank, r.item_id) for r in topk.top_k_by_dot_product(frame(users), frame(items)).collect()}
        assert exact == want
        near = topk.approximate_top_k(frame(users), frame(items)).collect()
        assert len(near) == len({(r.user_id, r.item_id) for r in near}) == 700
        assert all(r.score == scores[r.user_id, r.item_id] for r in near)
        hits = len({(r.user_id, r.item_id) for r in near} & {(u, i) for u, _, i in want})
        assert hits >= 0.9 * 700


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, features array<double>")
    some = spark.createDataFrame([(1, [1.0, 2.0])], none.schema)
    for search in (topk.top_k_by_dot_product, topk.approximate_top_k):
        assert search(some, none).count() == search(none, some).count() == 0
        assert [tuple(r) for r in search(some, some).collect()] == [(1, 1, 1, 5.0)]


def test_search_ends_early_without_losing_items(spark, monkeypatch):
    """Several steps of items whose lengths vary, repeated and zero vectors, and pairs left out."""
    monkeypatch.setattr(topk, "ITEMS_PER_STEP", 16)
    rng = np.random.default_rng(5)
    users = rng.normal(size=(60, 6))
    items = rng.normal(size=(500, 6)) * rng.pareto(2.0, size=(500, 1))
    users[3], items[17], items[400] = 0.0, 0.0, items[2]
    user_ids, item_ids = np.arange(60), np.arange(500)
    order = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")
    scores = topk.exact_scores(np.repeat(users, 500, axis=0), np.tile(items, (60, 1))).reshape(60, 500)
    left_out = (np.repeat(user_ids, 5), np.concatenate([np.argsort(-row)[:10:2] for row in scores]))
    without = (left_out[0], np.argsort(order)[left_out[1]])
    allowed = scores.copy()
    allowed[left_out] = -np.inf
    for pairs, table in ((None, scores), (without, allowed)):
        got = topk.top_k_block(user_ids, users, item_ids[order], items[order], 10, pairs)
        want = [(u, int(i)) for u in range(60) for i in np.lexsort((item_ids, -table[u]))[:10]]
        assert list(zip(got[0].tolist(), got[2].tolist())) == want
    scored = []
    monkeypatch.setattr(topk, "exact_scores", lambda u, v: scored.append(len(u)) or (u * v).sum(axis=1))
    topk.top_k_block(user_ids, users, item_ids[order], items[order], 10)
    assert scored[0] < 60 * 60
