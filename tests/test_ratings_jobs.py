from pyspark.sql import Row
from pyspark.sql import functions as F

from harrow.operators.sparse_rows import (
    INDICES_FOR_KEYS,
    KEYS_FOR_INDICES,
    explode_sparse_rows,
    interaction_projection,
    sparse_rows,
)
from harrow.plans import ratings_jobs as rj
from tests.oracle import assert_same, duck


def small_ratings(spark):
    # Ratings made up for the test; userId 16777217 cannot be held exactly by float32.
    return spark.createDataFrame(
        [
            Row(userId=1, movieId=20, rating=3.5, timestamp=100),
            Row(userId=1, movieId=10, rating=4.0, timestamp=101),
            Row(userId=2, movieId=10, rating=5.0, timestamp=102),
            Row(userId=2, movieId=10, rating=1.0, timestamp=103),
            Row(userId=16777217, movieId=30, rating=2.0, timestamp=104),
        ],
        "userId long, movieId long, rating float, timestamp long",
    )


def test_sparse_rows_small_case(spark):
    triples = interaction_projection(small_ratings(spark))
    by_user = {r.keys[0]: (r.indices, r.values, r.nnz) for r in sparse_rows(triples).collect()}
    assert by_user[1] == ([10, 20], [4.0, 3.5], 2)
    assert by_user[2] == ([10, 10], [1.0, 5.0], 2)
    assert by_user[16777217] == ([30], [2.0], 1)
    by_item = {
        r.keys[0]: (r.indices, r.values)
        for r in sparse_rows(triples, KEYS_FOR_INDICES).collect()
    }
    assert by_item[10] == ([1, 2, 2], [4.0, 1.0, 5.0])
    assert by_item[20] == ([1], [3.5])
    assert by_item[30] == ([16777217], [2.0])


def test_sparse_rows_explode_to_input_multiset(spark, sf0001):
    triples = rj.interaction_projection_job(spark, sf0001)
    for orientation in (INDICES_FOR_KEYS, KEYS_FOR_INDICES):
        back = explode_sparse_rows(sparse_rows(triples, orientation), orientation)
        assert back.exceptAll(triples).count() == 0
        assert triples.exceptAll(back).count() == 0


def test_projection_keeps_large_ids_exact(spark):
    out = interaction_projection(
        spark.createDataFrame([("16777217.0", "4294967297", "4.5")], "u string, m string, r string"),
        "u",
        "m",
        "r",
    ).collect()[0]
    assert out.keys == 16777217 and out.indices == 4294967297 and out.values == 4.5


def test_null_ids_are_rejected(spark):
    df = spark.createDataFrame([(None, 1, 1.0)], "keys long, indices long, values float")
    try:
        sparse_rows(df).collect()
    except Exception as exc:  # the job must fail
        assert "null keys" in str(exc)
    else:
        raise AssertionError("null ids were accepted")


def test_oracles(spark, sf001):
    con = duck(sf001)
    assert_same(rj.interaction_projection_job(spark, sf001), con, rj.INTERACTION_PROJECTION_SQL)
    assert_same(rj.items_per_user(spark, sf001), con, rj.ITEMS_PER_USER_SQL)
    assert_same(rj.users_per_item(spark, sf001), con, rj.USERS_PER_ITEM_SQL)
    assert_same(rj.ratings_train_eval_split(spark, sf001), con, rj.RATINGS_TRAIN_EVAL_SPLIT_SQL)


def test_pair_split_shared_by_repeats(spark, sf001):
    tagged = rj.ratings_train_eval_split(spark, sf001)
    per_pair = tagged.groupBy("userId", "movieId").agg(F.countDistinct("split").alias("n"))
    assert per_pair.filter("n > 1").count() == 0
    share = tagged.filter("split = 'train'").count() / tagged.count()
    assert 0.75 < share < 0.85
    again = rj.ratings_train_eval_split(spark, sf001).repartition(7)
    assert again.exceptAll(tagged).count() == 0


def test_hot_keys_are_split_and_rows_stay_whole(spark, sf001):
    from harrow.operators.sparse_rows import hot_keys

    triples = rj.interaction_projection_job(spark, sf001)
    hot = hot_keys(triples.withColumnRenamed("indices", "g"), "g")
    assert 318 in hot and len(hot) <= 100
    split = sparse_rows(triples, KEYS_FOR_INDICES)
    plain = sparse_rows(triples, KEYS_FOR_INDICES, split_hot_keys=False)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_current_ratings_match_duckdb(spark, data_root):
    for sf in ("sf0.001", "odd"):
        d = f"{data_root}/{sf}"
        assert_same(rj.current_ratings(spark, d), duck(d), rj.CURRENT_RATINGS_SQL)
