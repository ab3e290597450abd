"""Structured Streaming versions of the ingest, sparse-row and scoring jobs.

Inputs arrive as files in a landing folder: line records (file_name, line_no,
line) for raw CSV and JSON-lines files, or typed rows for ratings. Every job
reuses the batch operators on the stream, writes through an exactly-once sink
(the file sink's commit log, or one complete folder for each batch), and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating a line.

Each ``start_*`` function starts the query with an ``availableNow`` trigger
(process everything that has landed, then stop) and returns it; ``run_to_end``
waits for it and re-raises its error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harrow.models.wide_deep import load_model, score
from harrow.operators.feature_transform import FittedFeatureTransform
from harrow.operators.sparse_rows import interaction_projection, merge_sparse_rows, sparse_rows
from harrow.operators.wide_deep import assemble
from harrow.plans.workspace import beside, finished, join_path
from harrow.sources.delimited import RATINGS_LAYOUT, checked_lines, field_columns, typed_values
from harrow.sources.json_instances import decode_json_lines, instance_schema

LINE_SCHEMA = "file_name string, line_no bigint, line string"
SPARSE_ROW_SCHEMA = "keys array<bigint>, indices array<bigint>, values array<float>, nnz bigint"
VALID, QUARANTINE = "valid", "quarantine"

# Files that a micro-batch takes at most: bounds its memory without a batch for every small file.
FILES_PER_BATCH = 1000


def _reader(spark: SparkSession, landing: str, schema, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(landing)


def _start(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(availableNow=True).start(out)


# -- ratings ingest ------------------------------------------------------------------------------

def start_ratings_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_batch: int | None = FILES_PER_BATCH
) -> StreamingQuery:
    """Check each arriving data line; valid lines become typed rows, malformed ones are quarantined.

    One file sink partitioned by ``status``: ``status=valid`` is the typed ratings
    table and ``status=quarantine`` holds the lines with their reasons.
    """
    lines = _reader(spark, landing, LINE_SCHEMA, max_files_per_batch)
    checked = checked_lines(lines, RATINGS_LAYOUT)
    ok = F.col("reason").isNull()
    # Typed values are computed only for valid lines; the casts would fail on the others.
    guarded = [F.when(ok, v) for v in typed_values(field_columns(RATINGS_LAYOUT), RATINGS_LAYOUT)]
    rows = checked.select(
        "file_name",
        "line_no",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("status"),
        *[g.alias(name) for g, name in zip(guarded, RATINGS_LAYOUT.names)],
        "reason",
        "line",
    )
    return _start(rows, out, checkpoint, ["status"])


def ingested_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The typed ratings table written by the ingest job (committed files only)."""
    return spark.read.parquet(out).where(F.col("status") == VALID).select(
        "file_name", "line_no", *RATINGS_LAYOUT.names
    )


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("status") == QUARANTINE).select("file_name", "line_no", "reason", "line")


# -- sparse rows kept up to date -----------------------------------------------------------------

def start_sparse_rows(
    spark: SparkSession, landing: str, ratings_schema, out: str, checkpoint: str, max_files_per_batch: int | None = FILES_PER_BATCH
) -> StreamingQuery:
    """Add every batch's new ratings to the per-user sparse rows in ``out``.

    A batch writes one row for each of its users, with the new entries alone, so its work depends on what has
    landed and not on what is there; ``current_rows`` merges the parts of each user. There is no state to keep
    between batches and no watermark: late ratings count like any other. A batch that is repeated after a stop
    counts once.
    """
    ratings = _reader(spark, landing, ratings_schema, max_files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:09d}"
        if not finished(out, name, "_SUCCESS"):
            sparse_rows(interaction_projection(batch)).write.parquet(beside(join_path(out, name)))

    return ratings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert).trigger(availableNow=True).start()


def _parts(spark: SparkSession, out: str, snapshot: str | None) -> tuple[DataFrame, int]:
    """The rows of the snapshot and of all complete batches after it, and the number of the last batch."""
    parts, last = spark.createDataFrame([], SPARSE_ROW_SCHEMA), -1
    if snapshot is not None:
        covered = spark.read.parquet(snapshot)
        parts, last = covered.drop("last_batch"), covered.agg(F.coalesce(F.max("last_batch"), F.lit(-1))).first()[0]
    batches = {path: int(path.rsplit("/", 1)[1].split("-")[1]) for path in finished(out, "batch", "_SUCCESS")}
    later = [path for path, number in batches.items() if number > last]
    if later:
        parts = parts.unionByName(spark.read.schema(SPARSE_ROW_SCHEMA).parquet(*later))
    return parts, max([last, *batches.values()])


def current_rows(spark: SparkSession, out: str, snapshot: str | None = None) -> DataFrame:
    """The sparse row of every user; with a snapshot from ``compact_rows``, only later batches are merged into it."""
    return merge_sparse_rows(_parts(spark, out, snapshot)[0])


def compact_rows(spark: SparkSession, out: str, snapshot: str, previous: str | None = None) -> DataFrame:
    """Write the sparse row of every user to ``snapshot``, a new folder, which spares readers the batches so far.

    A previous snapshot can seed the new one. The batches stay as they are.
    """
    parts, last = _parts(spark, out, previous)
    merge_sparse_rows(parts).withColumn("last_batch", F.lit(last).cast("bigint")).write.parquet(snapshot)
    return spark.read.parquet(snapshot).drop("last_batch")


# -- feature transform and scoring on arriving instances -----------------------------------------

def start_feature_transform(
    spark: SparkSession,
    landing: str,
    transform_path: str,
    training_schema,
    label_col: str,
    out: str,
    checkpoint: str,
    max_files_per_batch: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Decode arriving JSON lines and apply a saved transform; appends transformed rows to ``out``."""
    transform = FittedFeatureTransform.load(spark, transform_path)
    lines = _reader(spark, landing, LINE_SCHEMA, max_files_per_batch)
    decoded = decode_json_lines(lines, instance_schema(training_schema, label_col))
    keep = ["file_name", "line_no"] + ([transform.key_col] if transform.key_col else [])
    return _start(transform.transform_keeping(decoded, keep), out, checkpoint)


def start_scoring(
    spark: SparkSession,
    landing: str,
    export_path: str,
    training_schema,
    out: str,
    checkpoint: str,
    max_files_per_batch: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Score arriving JSON lines with an exported model and its transform; appends predictions to ``out``."""
    model = load_model(spark, export_path)
    transform = FittedFeatureTransform.load(spark, model.meta["transform_path"])
    lines = _reader(spark, landing, LINE_SCHEMA, max_files_per_batch)
    decoded = decode_json_lines(lines, instance_schema(training_schema, model.meta.get("label")))
    key = model.meta.get("key")
    keep = ["file_name", "line_no"] + ([key] if key else [])
    transformed = transform.transform_keeping(decoded, keep)
    assembled = assemble(transformed, transform.string_cols, transform.vocab_sizes, transform.deep_columns(), keep=keep)
    return _start(score(spark, model, assembled, keep), out, checkpoint)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
