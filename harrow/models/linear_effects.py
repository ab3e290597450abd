"""A linear model over one-hot tokens: how much each token adds to the label.

Base and effects minimise the squared error over all rows plus ``ridge`` times the sum of squared
effects; the base is free. The rows are read once, to count how often every two
tokens meet. These counts are the normal equations, and conjugate gradients solve them, each
coordinate scaled by its own count. Effects and search directions are columns of a table with
one row for each token: a step joins it to the counts, and no task or driver ever holds the
effects of a whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.plans.workspace import checkpoint_root

#: The search ends when the scaled gradient has shrunk by this factor.
TOLERANCE = 1e-9
MOST_STEPS = 500


def fit_effects(rows: DataFrame, ridge: float = 1.0) -> tuple[DataFrame, float]:
    """Return (slot, effect) for every slot that occurs, and the base.

    ``rows`` has ``slots``, an array of distinct token numbers, and the label ``y``. Rows whose
    label is null or NaN don't count. Without any other row there are no effects and the base is 0.
    """
    checkpoint_root(rows.sparkSession)
    whole = rows.where(F.col("y").isNotNull() & ~F.isnan("y"))
    alike = whole.groupBy("slots").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y").cast("double")).alias("total")).checkpoint()
    size, total = alike.agg(F.sum("n"), F.sum("total")).first()
    if not size:
        return rows.sparkSession.createDataFrame([], "slot long, effect double"), 0.0
    mean = total / size
    meets = (
        alike.select(F.explode("slots").alias("slot"), "slots", "n")
        .select("slot", F.explode("slots").alias("other"), "n")
        .groupBy("slot", "other")
        .agg(F.sum("n").alias("n"))
        .repartition("other")
        .persist()
    )
    # The free base is eliminated: it takes the mean of what the effects leave.
    n, p, q, r, scale = (F.col(c) for c in ("n", "p", "q", "r", "scale"))
    state = (
        alike.select(F.explode("slots").alias("slot"), "n", "total")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"), (F.sum("total") - F.sum("n") * mean).alias("r"))
        .withColumn("scale", n + ridge - n * n / size)
        .select("slot", "n", "scale", F.lit(0.0).alias("effect"), "r", (r / scale).alias("p"))
        .checkpoint()
    )
    left, weighed = state.agg(F.sum(r * r / scale), F.sum(n * p)).first()
    start = left
    for _ in range(MOST_STEPS):
        if not left or left <= TOLERANCE**2 * start:
            break
        directions = state.select(F.col("slot").alias("other"), "p")
        product = meets.join(directions, "other").groupBy("slot").agg(F.sum(n * p).alias("sum"))
        state = state.join(product, "slot").withColumn("q", F.col("sum") + ridge * p - n * (weighed / size)).drop("sum").checkpoint()
        sums = state.agg(
            F.sum(p * q), F.sum(r * r / scale), F.sum(r * q / scale), F.sum(q * q / scale), F.sum(n * r / scale), F.sum(n * q / scale)
        ).first()
        step = left / sums[0]
        after = max(0.0, sums[1] - 2 * step * sums[2] + step * step * sums[3])
        turn = after / left
        weighed = sums[4] - step * sums[5] + turn * weighed
        rest = r - step * q
        state = state.select("slot", "n", "scale", (F.col("effect") + step * p).alias("effect"), rest.alias("r"), (rest / scale + turn * p).alias("p"))
        left = after
    state = state.select("slot", "n", "effect").checkpoint()
    meets.unpersist()
    return state.select("slot", "effect"), mean - (state.agg(F.sum(n * F.col("effect"))).first()[0] or 0.0) / size
