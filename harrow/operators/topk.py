"""Top-k items per user by dot product of factor vectors.

All items count for every user; no normalisation, nothing excluded but the pairs the caller names.
Ties (equal scores) go to the lower item id. Scores are double-precision dot
products summed left to right over the dimensions.

Plan: an item table under ``BLOCK_BYTES`` is broadcast, and users stream past it in
tasks that multiply Arrow batches of user vectors by the items, longest items first. A
user leaves the search once no item left is long enough to reach the k best; these
are then re-scored exactly. A larger catalogue is hashed
into blocks of that size, and the users into parts; each task scores one part
against one block, and a window merges at most blocks * k candidates per user. Only
a broadcast catalogue passes through the Spark driver, and no pair table is built.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.plans.shipping import ship_package
from harrow.sources.tables import spread

# Largest block of items, or part of the users, that a scoring task holds, in bytes of float64 vectors.
BLOCK_BYTES = 64 * 1024 * 1024
# Users and items in one matrix product: 32 MB of scores.
USERS_PER_STEP = 4096
ITEMS_PER_STEP = 1024
# How much closer than any item so far the approximate search expects another one to point.
MARGIN = 1.15
# Scores closer than this (relative) to the k-th best are re-scored exactly.
TIE_TOLERANCE = 1e-9

RESULT_SCHEMA = "user_id bigint, rank int, item_id bigint, score double"


def exact_scores(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Row-wise dot products of paired rows, accumulated dimension by dimension."""
    acc = np.zeros(u.shape[0], dtype=np.float64)
    for d in range(u.shape[1]):
        acc += u[:, d] * v[:, d]
    return acc


def _candidates(users: np.ndarray, items: np.ndarray, k: int, without, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of users and of items for every pair that can be among the user's k best.

    ``items`` come longest first. No item can score above ``|u| * |item|``, so a user is done as soon as the
    longest item left is too short to reach the k-th best score. If not ``exact``, the best cosine so far and
    a margin stand in for the highest possible one, which ends the search earlier.
    """
    lengths, norms = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1)
    best = np.full((len(users), k), -np.inf)
    cosine = np.ones(len(users))
    searching = np.arange(len(users))
    found = []
    for start in range(0, len(items), ITEMS_PER_STEP):
        kth = best[searching].min(axis=1)
        within = lengths[searching] * np.minimum(cosine[searching] * MARGIN, 1) * norms[start] >= kth - _slack(kth)
        searching, kth = searching[within], kth[within]
        if not len(searching):
            break
        step = items[start : start + ITEMS_PER_STEP]
        scores = users[searching] @ step.T
        if without is not None:
            of, item = (rows[(without[1] >= start) & (without[1] < start + len(step))] for rows in without)
            at = np.minimum(np.searchsorted(searching, of), len(searching) - 1)
            known = searching[at] == of
            scores[at[known], item[known] - start] = -np.inf
        if start == 0:
            if not exact:
                highest = (scores / np.maximum(norms[: len(step)], np.finfo(float).tiny)).max(axis=1)
                cosine = np.clip(highest / np.maximum(lengths, np.finfo(float).tiny), 0, 1)
            if len(step) > k:
                kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        at, item = np.nonzero((scores >= (kth - _slack(kth))[:, None]) & (scores > -np.inf))
        if not len(at):
            continue
        hits = scores[at, item]
        found.append((searching[at], item + start, hits))
        if not exact:
            closeness = hits / np.maximum(lengths[searching[at]] * norms[item + start], np.finfo(float).tiny)
            np.maximum.at(cosine, searching[at], np.minimum(closeness, 1))
        order = np.lexsort((-hits, at))
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        top = rank < k
        better = np.full((len(searching), k), -np.inf)
        better[at[top], rank[top]] = hits[order][top]
        changed = np.unique(at)
        both = np.concatenate([best[searching[changed]], better[changed]], axis=1)
        best[searching[changed]] = -np.partition(-both, k - 1, axis=1)[:, :k]
    if not found:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    rows, cols, scores = (np.concatenate(part) for part in zip(*found))
    kth = best.min(axis=1)
    keep = scores >= (kth - _slack(kth))[rows]
    return rows[keep], cols[keep]


def _slack(kth: np.ndarray) -> np.ndarray:
    return TIE_TOLERANCE * np.maximum(np.abs(kth), 1.0)


def top_k_block(
    user_ids: np.ndarray, users: np.ndarray, item_ids: np.ndarray, items: np.ndarray, k: int, without=None, exact: bool = True
):
    """(user_id, rank, item_id, score) arrays for the k best items of one block per user; items come longest first.

    ``without``, if given, holds rows of users and of items; these pairs are left out.
    """
    rows, cols = _candidates(users, items, min(k, len(items)), without, exact) if len(items) else (np.array([], dtype=np.int64),) * 2
    scores = exact_scores(users[rows], items[cols])
    order = np.lexsort((item_ids[cols], -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = rank < k
    return user_ids[rows[keep]], (rank[keep] + 1).astype(np.int32), item_ids[cols[keep]], scores[keep]


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if flat.shape[0] != len(column) * width:
        raise ValueError("factor vectors differ in width")
    return flat.reshape(len(column), width)


def _scorer(block: pa.Table, k: int, width: int, exact: bool):
    """Searches the block's items for the best of every user in Arrow batches."""
    item_ids, items = _ids(block["id"]), _vectors(block["f"].combine_chunks(), width)
    longest_first = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")
    item_ids, items = item_ids[longest_first], items[longest_first]
    order = np.argsort(item_ids)

    def known_pairs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of users and of items for the lists of item ids, as far as the block has them."""
        wanted = lists.flatten().to_numpy(zero_copy_only=False)
        users = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at = np.minimum(np.searchsorted(item_ids, wanted, sorter=order), len(order) - 1)
        found = item_ids[order[at]] == wanted
        return users[found], order[at[found]]

    def run(batches):
        for batch in batches:
            ids, vecs = _ids(batch.column("id")), _vectors(batch.column("f"), width)
            for s in range(0, len(ids), USERS_PER_STEP):
                e = s + USERS_PER_STEP
                without = known_pairs(batch.column("without").slice(s, USERS_PER_STEP)) if "without" in batch.schema.names else None
                yield _result(*top_k_block(ids[s:e], vecs[s:e], item_ids, items, k, without, exact))

    return run


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64) if isinstance(column, pa.Array) else column.to_numpy()


def _result(user_ids, ranks, item_ids, scores) -> pa.RecordBatch:
    columns = [pa.array(user_ids, pa.int64()), pa.array(ranks, pa.int32()), pa.array(item_ids, pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], ["user_id", "rank", "item_id", "score"])


def _factors(table: DataFrame, id_col: str, features: str) -> DataFrame:
    return table.select(F.col(id_col).cast("bigint").alias("id"), F.col(features).cast("array<double>").alias("f"))


def _size(items: DataFrame) -> tuple[int, int]:
    """Number of vectors and their width."""
    row = items.agg(F.count(F.lit(1)), F.max(F.size("f"))).first()
    return row[0], row[1] or 0


def _search(users: DataFrame, items: DataFrame, k: int, exact: bool) -> DataFrame:
    """The k best items of every user."""
    spark = users.sparkSession
    ship_package(spark)
    n_items, width = _size(items)
    if n_items == 0:
        return spark.createDataFrame([], RESULT_SCHEMA)
    row_bytes = width * 8 + 16
    blocks = math.ceil(n_items * row_bytes / BLOCK_BYTES)
    if blocks <= 1:
        shared = spark.sparkContext.broadcast(items.toArrow())
        return spread(users).mapInArrow(lambda batches: _scorer(shared.value, k, width, exact)(batches), RESULT_SCHEMA)

    parts = math.ceil(users.count() * row_bytes / BLOCK_BYTES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = users.withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    right = items.withColumn("block", dealt(blocks)).withColumn("part", every(parts))

    def score(some_users: pa.Table, block: pa.Table) -> pa.Table:
        found = _scorer(block, k, width, exact)(some_users.to_batches()) if len(block) else []
        return pa.Table.from_batches([_result([], [], [], []), *found])

    best = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(score, RESULT_SCHEMA)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_by_dot_product(
    users: DataFrame,
    items: DataFrame,
    k: int = 10,
    user_id: str = "id",
    item_id: str = "id",
    features: str = "features",
    without: DataFrame | None = None,
) -> DataFrame:
    """(user_id, rank, item_id, score): each user's k best items, rank 1 first.

    ``without`` has pairs (user_id, item_id) that are not listed, such as what a user knows already.
    """
    wanted = _factors(users, user_id, features)
    if without is not None:
        lists = without.groupBy(F.col("user_id").cast("bigint").alias("id")).agg(F.collect_set(F.col("item_id").cast("bigint")).alias("without"))
        wanted = wanted.join(lists, "id", "left").withColumn("without", F.coalesce("without", F.array().cast("array<bigint>")))
    return _search(wanted, _factors(items, item_id, features), k, exact=True)


def approximate_top_k(
    users: DataFrame, items: DataFrame, k: int = 10, user_id: str = "id", item_id: str = "id", features: str = "features"
) -> DataFrame:
    """About the k best items per user by dot product, usually after a fraction of the catalogue.

    The exact search goes on while the longest item left could still matter if it pointed exactly the user's way. This
    one expects no item to point much closer to that way (``MARGIN``) than the closest one so far, and stops sooner. Scores are exact; only an unusually well aligned short item can be missed.
    """
    return _search(_factors(users, user_id, features), _factors(items, item_id, features), k, exact=False)
