import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from harrow.models import factorization
from harrow.models.factorization import fit_weighted_factors
from harrow.operators import topk
from harrow.operators.split import train_eval
from harrow.plans.factor_jobs import unseen_title_recommendations


def test_user_vectors_minimise_the_weighted_error(spark):
    rng = np.random.default_rng(5)
    rows = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 12, 60), rng.integers(100, 115, 60), rng.integers(1, 6, 60))]
    rows += [(3, 100, float("nan")), (99, 101, None)]
    factors = fit_weighted_factors(
        spark.createDataFrame(rows, "userId long, movieId long, rating float"), rank=3, iterations=2, unobserved_weight=0.1, reg_param=0.2
    )
    items = {r.id: np.array(r.features) for r in factors.items.collect()}
    users = {r.id: np.array(r.features) for r in factors.users.collect()}
    assert set(users) == {r[0] for r in rows} and set(items) == {r[1] for r in rows}
    vectors = np.array(list(items.values()))
    for user, found in users.items():
        seen = {i: [r for u, j, r in rows if (u, j) == (user, i) and r is not None and r == r] for u, i, _ in rows if u == user}
        weight = np.array([1.0 if i in seen else 0.1 for i in items])
        target = np.array([np.mean(seen[i]) if seen.get(i) else 0.0 for i in items])
        left = vectors.T @ (weight[:, None] * vectors) + 0.2 * np.eye(3)
        assert np.allclose(found, np.linalg.solve(left, vectors.T @ (weight * target)), atol=1e-8)


def test_top_k_leaves_out_named_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    users, items = rng.normal(size=(9, 3)), rng.normal(size=(40, 3))
    known = {(u, i) for u in range(8) for i in rng.integers(0, 40, 12).tolist()} | {(8, i) for i in range(38)} | {(2, 999)}
    frame = lambda a: spark.createDataFrame([(n, r.tolist()) for n, r in enumerate(a)], "id long, features array<double>")
    without = spark.createDataFrame(sorted(known), "user_id long, item_id long")
    want = set()
    for u in range(9):
        left = [(-float(topk.exact_scores(users[u : u + 1], items[i : i + 1])[0]), i) for i in range(40) if (u, i) not in known]
        want |= {(u, rank, i) for rank, (_, i) in enumerate(sorted(left)[:10], 1)}
    for block_bytes in (1 << 20, 400):
        monkeypatch.setattr(topk, "BLOCK_BYTES", block_bytes)
        found = topk.top_k_by_dot_product(frame(users), frame(items), without=without).collect()
        assert {(r.user_id, r.rank, r.item_id) for r in found} == want


def test_unseen_titles_rank_held_out_ones_well(spark, sf0001):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    train, held_out = train_eval(ratings, ["userId", "movieId"], seed=42, train_fraction=0.8)
    seen, counts = {}, {}
    for r in train.select("userId", "movieId").collect():
        seen.setdefault(r.userId, set()).add(r.movieId)
        counts[r.movieId] = counts.get(r.movieId, 0) + 1
    wanted = {}
    for r in held_out.select("userId", "movieId").distinct().collect():
        if r.movieId in counts and r.userId in seen:
            wanted.setdefault(r.userId, set()).add(r.movieId)
    listed = {}
    for r in unseen_title_recommendations(spark, sf0001).orderBy("userId", "rank").collect():
        listed.setdefault(r.userId, []).append(r.movieId)
    assert set(listed) == set(seen) and all(
        len(t) == min(10, len(counts) - len(seen[u])) and not seen[u] & set(t) for u, t in listed.items()
    )
    popular = sorted(counts, key=lambda i: (-counts[i], i))
    best = {u: [i for i in popular if i not in seen[u]][:10] for u in wanted}
    recall = lambda lists: np.mean([len(set(lists[u]) & w) / len(w) for u, w in wanted.items()])
    assert recall(listed) >= 0.5 * recall(best)



def test_a_task_adds_up_the_pairs_of_a_user_before_they_are_shuffled(tmp_path, monkeypatch):
    monkeypatch.setattr(factorization, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 3))
    pq.write_table(pa.table({"id": [*range(30), None], "features": [*vectors.tolist(), [1.0, 1.0, 1.0]]}), tmp_path / "part-0.parquet")
    own = sorted(rng.integers(0, 6, 198).tolist())
    pairs = pa.table({"own": pa.array([None, None, *own], pa.int64()), "other": rng.integers(0, 33, 200), "target": rng.normal(size=200)})
    rows = [r for b in factorization._block_sums(str(tmp_path), 3, 0.9)(pairs.to_batches(70)) for r in b.to_pylist()]
    # One row for each of the seven ids, and another where the pairs of one id are cut.
    assert len(rows) <= 7 + 3
    for user in {r["own"] for r in rows}:
        want = np.zeros(9)
        for p in pairs.to_pylist():
            if p["own"] == user and p["other"] < 30:
                f = vectors[p["other"]]
                want += [*(0.9 * np.outer(f, f)[np.triu_indices(3)]), *(p["target"] * f)]
        assert np.allclose(sum(np.array(r["sums"]) for r in rows if r["own"] == user), want)
