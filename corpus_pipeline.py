"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes all documents that the one before it kept and returns those that it
keeps, with the same columns; the last returns token ids in place of the texts. Null texts count
as empty, which language identification drops as texts without a letter. Rows equal in both
id and text are one document: they stay or go together. Columns of any other name pass unchanged,
and an empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.decontamination import find_contamination
from harrow.llm.exact_dedup import exact_duplicates
from harrow.llm.language_id import fit, identify
from harrow.llm.piece_codec import encode, load_pieces
from harrow.llm.simhash_dedup import simhash_groups
from harrow.plans.workspace import join_path, new_work_dir
from harrow.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in the only column of ``ids``."""
    chosen = ids.toDF("chosen_id")
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")), "left_semi")


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """The documents for which ``keep`` holds after ``judge`` has added its columns.

    All columns but id, text and language are set aside meanwhile, so none can clash.
    """
    seen = [c for c in ("doc_id", "text", "lang") if c in docs.columns]
    rest = [c for c in docs.columns if c not in seen]
    packed = docs.select(*seen, F.struct(F.lit(0).alias("_"), *rest).alias("document"))
    return judge(packed).where(keep).select(*[c if c in seen else F.col("document")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those unlike every language that the labelled documents teach."""
    model = fit(docs)
    return _judged(docs, lambda rows: identify(rows, model), "not rejected")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, white space aside."""
    return _only(docs, exact_duplicates(docs).where("kept").select("keep_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash_groups(docs, shingle_words=4, max_bits=4)
    return _only(docs, groups.select("component_id").distinct())


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _judged(docs, lambda rows: find_contamination(rows, benchmark), "not contaminated")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every text by its token ids; ``exact`` says that they spell the same text again."""
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(docs, model, check=True).drop("text")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near-deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
