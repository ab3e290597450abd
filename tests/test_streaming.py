import glob
import os

from harrow.operators.sparse_rows import interaction_projection, sparse_rows
from harrow.streaming import jobs

RATINGS = "userId long, movieId long, rating float, note string"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sparse_rows_grow_by_what_lands(spark, scratch):
    landing, out, checkpoint = (f"{scratch}/{part}" for part in ("landing", "out", "checkpoint"))
    first = [(u, m, float(m % 5), None) for u in range(20) for m in range(30)]
    second = [(3, 7, 2.0, None), (3, 1, 1.0, "a repeated pair"), (99, 5, None, None)]
    run = lambda: jobs.run_to_end(jobs.start_sparse_rows(spark, landing, spark.createDataFrame([], RATINGS).schema, out, checkpoint))
    land = lambda rows: spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("append").parquet(landing)
    wanted = lambda rows: sparse_rows(interaction_projection(spark.createDataFrame(rows, RATINGS)))
    assert jobs.current_rows(spark, out).count() == 0
    land(first)
    run()
    assert same(jobs.current_rows(spark, out), wanted(first))
    jobs.compact_rows(spark, out, f"{scratch}/snapshot")
    land(second)
    run()
    everything = wanted(first + second)
    assert same(jobs.current_rows(spark, out), everything)
    assert same(jobs.current_rows(spark, out, f"{scratch}/snapshot"), everything)
    assert same(jobs.compact_rows(spark, out, f"{scratch}/newer", f"{scratch}/snapshot"), everything)
    assert same(jobs.current_rows(spark, out, f"{scratch}/newer"), everything)
    newest = sorted(glob.glob(f"{out}/batch-*"))[-1]
    assert {(r["keys"][0], r.nnz) for r in spark.read.parquet(newest).collect()} == {(3, 2), (99, 1)}

    # Stopped after writing the batch but before noting it, then also in the middle of writing it.
    for lost in ([], [f"{newest}/_SUCCESS"]):
        for path in [f"{checkpoint}/commits/1", f"{checkpoint}/commits/.1.crc", *lost]:
            os.remove(path)
        run()
        assert same(jobs.current_rows(spark, out), everything)
    assert len(glob.glob(f"{out}/batch-*")) == 3
