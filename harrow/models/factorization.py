"""Matrix factorisation of ratings with Spark's ALS, for 64-bit, non-dense ids.

ALS needs 32-bit integer ids, so users and items are first mapped to dense
indices by a distributed numbering (no single-task window), the ratings are
joined to those indices, and the learned factors are joined back to the
original ids. Every ratings row counts, repeats included.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.functions.columns import sequential_dot
from harrow.operators.indexing import dense_ids
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import checkpoint_root, file_system, join_path, new_work_dir

# Id maps up to this many rows are broadcast into the ratings join.
BROADCAST_ID_MAP_ROWS = 5_000_000
INT32_MAX = 2**31 - 1
VECTORS = "id long, features array<double>"
# Ratings a block of users or titles holds on average; few data are cut into LEAST_BLOCKS.
RATINGS_PER_BLOCK = 5_000_000
LEAST_BLOCKS = 10
# Rated pairs that a task of the weighted factorisation holds on average, and those it multiplies at once.
PAIRS_PER_TASK = 2_000_000
PAIRS_AT_ONCE = 20_000


@dataclass
class Factors:
    """Learned vectors, keyed by the original ids."""

    users: DataFrame  # id bigint, features array<float>
    items: DataFrame  # id bigint, features array<float>
    rank: int


def _attach(df: DataFrame, mapping: DataFrame, key: str, dense: str, size: int) -> DataFrame:
    right = mapping.select(F.col(key).alias(key), F.col("dense_id").cast("int").alias(dense))
    if size <= BROADCAST_ID_MAP_ROWS:
        right = F.broadcast(right)
    return df.join(right, key)


def fit_factors(
    ratings: DataFrame,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    seed: int = 42,
) -> Factors:
    """Fit ALS (explicit feedback) and return user and item factors under the original ids."""
    spark = ratings.sparkSession
    checkpoint_root(spark)
    triples = ratings.select(
        F.col(user_col).cast("bigint").alias("u_id"),
        F.col(item_col).cast("bigint").alias("i_id"),
        F.col(rating_col).cast("float").alias("r"),
    )
    users = dense_ids(triples, "u_id")
    items = dense_ids(triples, "i_id")
    n_users, n_items = users.count(), items.count()
    if max(n_users, n_items) > INT32_MAX:
        raise ValueError("more distinct ids than ALS can index")
    indexed = _attach(_attach(triples, users, "u_id", "u", n_users), items, "i_id", "i", n_items)
    blocks = max(LEAST_BLOCKS, math.ceil(triples.count() / RATINGS_PER_BLOCK))
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        seed=seed,
        nonnegative=False,
        implicitPrefs=False,
        coldStartStrategy="nan",
        checkpointInterval=5,
    )
    model = als.fit(indexed)
    user_vectors = model.userFactors.join(
        users.select(F.col("dense_id").cast("int").alias("id"), F.col("u_id")), "id"
    ).select(F.col("u_id").alias("id"), F.col("features"))
    item_vectors = model.itemFactors.join(
        items.select(F.col("dense_id").cast("int").alias("id"), F.col("i_id")), "id"
    ).select(F.col("i_id").alias("id"), F.col("features"))
    return Factors(users=user_vectors, items=item_vectors, rank=rank)


def fold_in_users(
    ratings: DataFrame,
    item_vectors: DataFrame,
    reg_param: float = 0.1,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
) -> DataFrame:
    """Vectors (id, features) for users from their ratings and given item vectors, without retraining.

    A user's vector minimises the squared error over the user's ratings plus ``reg_param``
    times its squared length. Spark sums the normal equations of every user, so a
    user with many ratings is a partial sum in many tasks; each task then solves one small
    system for each user. Ratings of items without a vector count for nothing.
    """
    width = _width(item_vectors)
    rated = ratings.where(F.col(rating_col).isNotNull()).groupBy(
        F.col(user_col).cast("bigint").alias("own"), F.col(item_col).cast("bigint").alias("other")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"), F.sum(F.col(rating_col).cast("double")).alias("target"))
    if not width:
        return ratings.sparkSession.createDataFrame([], VECTORS)
    f = F.col("f")
    terms = [F.col("weight") * f[i] * f[j] for i, j in _above(width)] + [F.col("target") * f[i] for i in range(width)]
    known = item_vectors.select(F.col("id").alias("other"), F.col("features").cast("array<double>").alias("f"))
    equations = rated.join(known, "other").groupBy("own").agg(F.array(*[F.sum(t) for t in terms]).alias("sums"))
    return _solve(equations, width, reg_param * np.eye(width))


def _width(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.size("features"))).first()[0] or 0


def _above(width: int) -> list[tuple[int, int]]:
    """The places on and above the diagonal of a square matrix."""
    return [(i, j) for i in range(width) for j in range(i, width)]


def _solve(equations: DataFrame, width: int, common: np.ndarray) -> DataFrame:
    """The vector (id, features) of every ``own`` id that solves its normal equations.

    ``sums`` holds the sum of weight f f' over the vectors f of its ratings, on and above the diagonal, and the sum
    of target f; the vector solves (common + the former) x = the latter.
    """

    def solve(batches):
        above = _above(width)
        rows, columns = np.array(above, np.int64).reshape(-1, 2).T
        for batch in batches:
            sums = batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1)
            left = np.zeros((batch.num_rows, width, width))
            left[:, rows, columns] = left[:, columns, rows] = sums[:, : len(above)]
            found = np.linalg.solve(left + common, sums[:, len(above) :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column("own"), _lists(found)], ["id", "features"])

    return equations.mapInArrow(solve, VECTORS)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))


def _read_vectors(path: str, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in ``path`` of the sorted ``ids``, and which of them have one."""
    fs, folder = file_system(path)
    vectors, known = np.zeros((len(ids), width)), np.zeros(len(ids), bool)
    stored = pads.dataset(folder, filesystem=fs, format="parquet")
    for batch in stored.to_batches(
        columns=["id", "features"], filter=pads.field("id").is_valid(), use_threads=False, batch_readahead=1, fragment_readahead=1
    ):
        found = batch.column("id").to_numpy()
        at = np.minimum(np.searchsorted(ids, found), len(ids) - 1)
        hit = ids[at] == found
        vectors[at[hit]] = batch.column("features").flatten().to_numpy().reshape(-1, width)[hit]
        known[at[hit]] = True
    return vectors, known


def _block_sums(path: str, width: int, weight: float):
    """What the rated pairs of a task, sorted by ``own``, add to the normal equations of each ``own`` id.

    The task reads the vectors of its ``other`` ids from the files in ``path``.
    """

    def run(batches):
        received = [b for b in batches if b.num_rows]
        if not received:
            return
        pairs = pa.Table.from_batches(received)
        ids, at = np.unique(pairs["other"].to_numpy(), return_inverse=True)
        vectors, known = _read_vectors(path, ids, width)
        if not known.all():
            pairs, at = pairs.filter(pa.array(known[at])), at[known[at]]
        rows, columns = np.array(_above(width), np.int64).reshape(-1, 2).T
        for first in range(0, len(at), PAIRS_AT_ONCE):
            part = pairs.slice(first, PAIRS_AT_ONCE).combine_chunks()
            own = part["own"].chunk(0).dictionary_encode("encode")
            f = vectors[at[first : first + PAIRS_AT_ONCE]]
            terms = np.concatenate([weight * f[:, rows] * f[:, columns], part["target"].to_numpy()[:, None] * f], axis=1)
            starts = np.flatnonzero(np.diff(own.indices.to_numpy(), prepend=-1))
            yield pa.RecordBatch.from_arrays([own.dictionary, _lists(np.add.reduceat(terms, starts))], ["own", "sums"])

    return run


def fit_weighted_factors(
    ratings: DataFrame,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
    rank: int = 10,
    iterations: int = 6,
    unobserved_weight: float = 0.05,
    reg_param: float = 0.1,
    seed: int = 42,
) -> Factors:
    """Weighted alternating least squares (Hu, Koren and Volinsky, 2008), over unrated pairs too.

    Dot products approximate a pair's mean rating with weight 1, and 0 for every pair without a
    rating with weight ``unobserved_weight``. The unrated pairs are never listed: their
    share is one rank-by-rank matrix for all users, summed over the items' vectors, and
    likewise for the items. The rated pairs are dealt to tasks twice, in the order of users and of items,
    and stay there. In each half step a task reads the other side's vectors from files and sums
    the normal equations of its own side, so only these sums are shuffled; a popular item is a
    partial sum in many tasks.
    """
    spark = ratings.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = new_work_dir(spark, "weighted_factors")
    tasks = max(LEAST_BLOCKS, math.ceil(ratings.count() / PAIRS_PER_TASK))
    # A pair whose ratings are all missing was seen, but says nothing in its favour.
    rating = F.when(~F.isnan(rating_col), F.col(rating_col).cast("double"))
    pairs = ratings.groupBy(F.col(user_col).cast("bigint").alias("user"), F.col(item_col).cast("bigint").alias("item")).agg(
        F.coalesce(F.avg(rating), F.lit(0.0)).alias("target")
    )
    by_user = pairs.repartitionByRange(tasks, "user", "item").sortWithinPartitions("user").checkpoint()
    by_item = by_user.repartitionByRange(tasks, "item", "user").sortWithinPartitions("item").checkpoint()

    def stored(vectors: DataFrame, name: str) -> tuple[DataFrame, str]:
        path = join_path(folder, name)
        vectors.write.parquet(path)
        return spark.read.schema(VECTORS).parquet(path), path

    def half_step(dealt: DataFrame, own: str, other: str, known: tuple[DataFrame, str], name: str) -> tuple[DataFrame, str]:
        vectors, path = known
        f = F.col("features")
        products = vectors.agg(*[F.sum(f[i] * f[j]) for i in range(rank) for j in range(rank)]).first()
        everyone = np.array([v or 0.0 for v in products]).reshape(rank, rank)
        rated = dealt.where(F.col(other).isNotNull()).select(F.col(own).alias("own"), F.col(other).alias("other"), "target")
        sums = [F.sum(F.col("sums")[k]) for k in range(len(_above(rank)) + rank)]
        equations = (
            rated.mapInArrow(_block_sums(path, rank, 1 - unobserved_weight), "own long, sums array<double>")
            .groupBy("own")
            .agg(F.array(*sums).alias("sums"))
        )
        return stored(_solve(equations, rank, unobserved_weight * everyone + reg_param * np.eye(rank)), name)

    chance = lambda k: F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "item"), F.lit(1 << 20)) / float(1 << 20)
    first = by_item.select("item").distinct().select(F.col("item").alias("id"), F.array(*[chance(k) for k in range(rank)]).alias("features"))
    items = stored(first, "items-0")
    for step in range(1, iterations + 1):
        users = half_step(by_user, "user", "item", items, f"users-{step}")
        items = half_step(by_item, "item", "user", users, f"items-{step}")
    users = half_step(by_user, "user", "item", items, "users")
    return Factors(users=users[0], items=items[0], rank=rank)


def score_ratings(
    ratings: DataFrame,
    user_vectors: DataFrame,
    item_vectors: DataFrame,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
) -> DataFrame:
    """Ratings rows with ``label`` and ``prediction`` (null when a vector is missing)."""
    u = user_vectors.select(F.col("id").alias("__u"), F.col("features").alias("__uf"))
    i = item_vectors.select(F.col("id").alias("__i"), F.col("features").alias("__if"))
    joined = ratings.select(
        F.col(user_col).alias("__ru"), F.col(item_col).alias("__ri"), F.col(rating_col).cast("double").alias("label")
    )
    joined = joined.join(u, joined["__ru"] == u["__u"], "left").join(i, F.col("__ri") == i["__i"], "left")
    prediction = F.when(
        F.col("__uf").isNotNull() & F.col("__if").isNotNull(), sequential_dot("__uf", "__if")
    )
    return joined.select(
        F.col("__ru").alias(user_col), F.col("__ri").alias(item_col), "label", prediction.alias("prediction")
    )


def rmse_summary(scored: DataFrame) -> DataFrame:
    """rows_scored, rows_skipped, rmse, average_loss, label_mean, prediction_mean (one row)."""
    ok = F.col("prediction").isNotNull()
    err2 = F.when(ok, F.pow(F.col("label") - F.col("prediction"), 2))
    return scored.agg(
        F.count(F.when(ok, 1)).cast("bigint").alias("rows_scored"),
        F.count(F.when(~ok, 1)).cast("bigint").alias("rows_skipped"),
        F.sqrt(F.avg(err2)).alias("rmse"),
        F.avg(err2).alias("average_loss"),
        F.avg(F.when(ok, F.col("label"))).alias("label_mean"),
        F.avg(F.col("prediction")).alias("prediction_mean"),
    )
