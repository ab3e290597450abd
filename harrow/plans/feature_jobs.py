"""Jobs over the account feature table and the JSON scoring instances.

The training table has a key ``id`` and a label ``y``; every other string column
is a categorical feature and every other numeric column a numeric feature. The
SQL constants restate each job's result for DuckDB over the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions.columns import is_token, valid_number
from harrow.operators.feature_transform import (
    FeatureTransform,
    FittedFeatureTransform,
    load_schema,
    split_columns,
)
from harrow.operators.scaling import (
    average_column,
    average_name,
    minmax_column,
    numeric_statistics,
    statistics_table,
    sum_columns,
    zscore_column,
)
from harrow.operators.split import EVAL, TRAIN, train_eval, with_split
from harrow.operators.vocabulary import UNKNOWN_ID, apply_vocabulary, fit_vocabulary
from harrow.operators.wide_deep import assemble
from harrow.plans.workspace import join_path, new_work_dir
from harrow.sources.json_instances import decode_json_lines, instance_schema
from harrow.sources.tables import read_table

KEY, LABEL = "id", "y"
SEED, TRAIN_FRACTION = 42, 0.8


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_features")


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    return split_columns(df.schema, [KEY, LABEL])


# -- single operators ----------------------------------------------------------------------------

def train_eval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row tagged train or eval by a seeded hash of its id."""
    return with_split(accounts(spark, data_dir), [KEY], SEED, TRAIN_FRACTION)


def vocabulary_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of every string feature: (column_name, token, count, vocab_id)."""
    df = accounts(spark, data_dir)
    strings, _ = feature_columns(df)
    return fit_vocabulary(df, strings)


def decoded_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring instances decoded by the training schema without the label."""
    lines = read_table(spark, data_dir, "instance_lines")
    schema = instance_schema(accounts(spark, data_dir).schema, LABEL)
    return decode_json_lines(lines, schema)


def json_instance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature rows decoded from the JSON-lines scoring instances."""
    return decoded_instances(spark, data_dir)


def vocabulary_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring instances with each string feature replaced by its training vocabulary id."""
    train = accounts(spark, data_dir)
    strings, _ = feature_columns(train)
    vocab = fit_vocabulary(train, strings)
    applied = apply_vocabulary(decoded_instances(spark, data_dir), vocab, strings)
    return applied.select("file_name", "line_no", KEY, *strings)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and <f>_0_1 for every numeric feature, from whole-table bounds."""
    df = accounts(spark, data_dir)
    _, numerics = feature_columns(df)
    stats = numeric_statistics(df, numerics)
    return df.select(KEY, *[minmax_column(c, stats[c]).alias(f"{c}_0_1") for c in numerics])


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and <f>_z for every numeric feature, from whole-table mean and population deviation."""
    df = accounts(spark, data_dir)
    _, numerics = feature_columns(df)
    stats = numeric_statistics(df, numerics)
    return df.select(KEY, *[zscore_column(c, stats[c]).alias(f"{c}_z") for c in numerics])


def sum_to_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and <b>_avg = <b>_sum / transactions for every numeric <b>_sum column."""
    df = accounts(spark, data_dir)
    _, numerics = feature_columns(df)
    return df.select(KEY, *[average_column(s).alias(average_name(s)) for s in sum_columns(df, numerics)])


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics a saved transform holds for each numeric feature, one row per column."""
    df = accounts(spark, data_dir)
    _, numerics = feature_columns(df)
    return statistics_table(df, numerics)


def automatic_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default transform on the whole table, save it, and apply it to every row."""
    df = accounts(spark, data_dir)
    model = FeatureTransform(KEY, LABEL).fit(df)
    out = model.transform(df)
    model.save(new_work_dir(spark, "automatic_feature_transform"), out.schema)
    return out


def wide_deep_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed rows as a one-hot wide slot list and a dense deep vector."""
    df = accounts(spark, data_dir)
    model = FeatureTransform(KEY, LABEL).fit(df)
    return assemble(
        model.transform(df), model.string_cols, model.vocab_sizes, model.deep_columns(), keep=[KEY, LABEL]
    )


# -- feature preparation and reuse of the saved transform ------------------------------------------

@dataclass(frozen=True)
class PreparedFeatures:
    transform_path: str
    train_path: str
    eval_path: str


def prepare_features(spark: SparkSession, table: DataFrame, out_dir: str) -> PreparedFeatures:
    """Split, fit the transform on train rows, save it with its output schema, write both sets.

    The split is a projection over the scan; fitting is one aggregate plus one
    vocabulary count; both writes are narrow maps with broadcast lookups.
    """
    train, evaluation = train_eval(table, [KEY], SEED, TRAIN_FRACTION)
    model = FeatureTransform(KEY, LABEL).fit(train)
    transformed_train = model.transform(train)
    paths = PreparedFeatures(
        transform_path=join_path(out_dir, "transform"),
        train_path=join_path(out_dir, "train"),
        eval_path=join_path(out_dir, "eval"),
    )
    model.save(paths.transform_path, transformed_train.schema)
    transformed_train.write.parquet(paths.train_path)
    model.transform(evaluation).write.parquet(paths.eval_path)
    return paths


def feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared train and eval sets, read back from where they were written, tagged by split."""
    paths = prepare_features(spark, accounts(spark, data_dir), new_work_dir(spark, "feature_preparation"))
    train = spark.read.parquet(paths.train_path)
    evaluation = spark.read.parquet(paths.eval_path)
    return train.select(F.lit(TRAIN).alias("split"), "*").unionByName(
        evaluation.select(F.lit(EVAL).alias("split"), "*")
    )


def apply_saved_transform(spark: SparkSession, transform_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved transform in a job that never sees its training rows and apply it."""
    model = FittedFeatureTransform.load(spark, transform_path)
    out = model.transform(rows)
    saved = load_schema(spark, transform_path)
    if [(f.name, f.dataType) for f in out.schema.fields] != [(f.name, f.dataType) for f in saved.fields]:
        raise ValueError(f"reloaded output schema {out.schema} differs from the saved {saved}")
    return out


def transform_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on train rows and save; reload separately and transform the eval rows."""
    table = accounts(spark, data_dir)
    train, evaluation = train_eval(table, [KEY], SEED, TRAIN_FRACTION)
    path = join_path(new_work_dir(spark, "transform_save_and_reload"), "transform")
    model = FeatureTransform(KEY, LABEL).fit(train)
    model.save(path, model.transform(train).schema)
    return apply_saved_transform(spark, path, evaluation)


def feature_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scoring instances have moved from the training table, one row per feature.

    ``unseen`` is the share of present values outside the vocabulary or the training range.
    """
    table = accounts(spark, data_dir)
    instances = decoded_instances(spark, data_dir)
    model = FeatureTransform(KEY, LABEL).fit(table)
    strings, numerics = model.string_cols, model.numeric_cols
    share = lambda condition: F.avg(condition.cast("double"))
    present = {c: F.coalesce(is_token(c), F.lit(False)) for c in strings} | {c: valid_number(c).isNotNull() for c in numerics}
    in_training = table.agg(*[share(~present[c]).alias(c) for c in strings + numerics]).first()

    flagged = instances.select(*strings, *numerics, *[present[c].alias(f"{c}__present") for c in strings + numerics])
    coded = apply_vocabulary(flagged, model.vocabulary, strings)
    rows = []
    for c in strings + numerics:
        here = F.col(f"{c}__present")
        if c in strings:
            unseen, mean_z = F.col(c) == UNKNOWN_ID, F.lit(None).cast("double")
        else:
            s, x = model.stats[c], valid_number(c)
            unseen = F.lit(True) if s.min is None else (x < F.lit(s.min)) | (x > F.lit(s.max))
            mean_z = F.avg(zscore_column(c, s))
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(in_training[c]).cast("double").alias("train_missing"),
                share(~here).alias("instance_missing"),
                share(F.when(here, unseen)).alias("unseen"),
                mean_z.alias("mean_z"),
            )
        )
    return coded.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


# -- SQL restatements for DuckDB -------------------------------------------------------------------

STRINGS = ["segment", "country", "channel", "currency", "campaign"]
NUMERICS = ["x1", "balance", "tenure_days", "spend_sum", "visits_sum", "transactions", "plan_version"]
SUMS = ["spend_sum", "visits_sum"]


def _split_sql(key: str = "id") -> str:
    return (
        f"CASE WHEN ('0x' || substr(md5('42:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8 "
        "THEN 'train' ELSE 'eval' END"
    )


def _valid_sql(c: str) -> str:
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def _token_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND strpos({c}, chr(10)) = 0 AND strpos({c}, chr(13)) = 0)"


def _vocab_cte(source: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS token FROM {source}" for c in STRINGS
    )
    return f"""vocab AS (
  SELECT column_name, token, CAST(count(*) AS BIGINT) AS count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, token DESC) - 1 AS BIGINT)
           AS vocab_id
  FROM ({unions}) t WHERE {_token_sql('token')} GROUP BY column_name, token)"""


def _stats_cte(source: str) -> str:
    parts = []
    for c in NUMERICS:
        v = _valid_sql(c)
        parts.append(f"min({v}) AS lo_{c}, max({v}) AS hi_{c}, avg({v}) AS mu_{c}, stddev_pop({v}) AS sd_{c}")
    return f"stats AS (SELECT {', '.join(parts)} FROM {source})"


def _minmax_sql(c: str, r: str = "r") -> str:
    v = _valid_sql(f"{r}.{c}")
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({v} - lo_{c}) / (hi_{c} - lo_{c}) END"


def _z_sql(c: str, r: str = "r") -> str:
    v = _valid_sql(f"{r}.{c}")
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN sd_{c} = 0 THEN 0.0 ELSE ({v} - mu_{c}) / sd_{c} END"


def _avg_sql(s: str, r: str = "r") -> str:
    return (
        f"CASE WHEN {r}.transactions IS NULL OR {r}.transactions = 0 THEN NULL "
        f"ELSE CAST({r}.{s} AS DOUBLE) / CAST({r}.transactions AS DOUBLE) END"
    )


def _vocab_joins(r: str = "r") -> str:
    return "\n".join(
        f"LEFT JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.token = {r}.{c}" for c in STRINGS
    )


def _transformed_select(passthrough: list[str], with_label: bool = True) -> str:
    cols = list(passthrough) + ["r.id AS id"] + (["r.y AS y"] if with_label else [])
    cols += [f"coalesce(v_{c}.vocab_id, -1) AS {c}" for c in STRINGS]
    for c in NUMERICS:
        cols += [f"{_minmax_sql(c)} AS {c}_0_1", f"{_z_sql(c)} AS {c}_z"]
    cols += [f"{_avg_sql(s)} AS {s[:-4]}_avg" for s in SUMS]
    return ",\n  ".join(cols)


def _instances_sql() -> str:
    def num(c, t):
        return f"CAST(json_extract(line, '$.{c}') AS {t})"

    cols = ["file_name", "line_no", f"CAST({num('id', 'DECIMAL(38,6)')} AS BIGINT) AS id"]
    for c in ["segment", "country", "channel"]:
        cols.append(f"json_extract_string(line, '$.{c}') AS {c}")
    cols.append(f"CAST({num('x1', 'DECIMAL(38,6)')} AS BIGINT) AS x1")
    for c in ["balance", "tenure_days", "spend_sum"]:
        cols.append(f"{num(c, 'DOUBLE')} AS {c}")
    for c in ["visits_sum", "transactions"]:
        cols.append(f"CAST({num(c, 'DECIMAL(38,6)')} AS BIGINT) AS {c}")
    cols.append("json_extract_string(line, '$.currency') AS currency")
    cols.append(f"{num('plan_version', 'DOUBLE')} AS plan_version")
    cols.append("json_extract_string(line, '$.campaign') AS campaign")
    return "SELECT " + ", ".join(cols) + " FROM instance_lines"


TRAIN_EVAL_SPLIT_SQL = f"SELECT {_split_sql()} AS split, * FROM account_features"

VOCABULARY_FIT_SQL = f"WITH {_vocab_cte('account_features')}\nSELECT * FROM vocab"

JSON_INSTANCE_SCAN_SQL = _instances_sql()

VOCABULARY_APPLY_SQL = f"""WITH {_vocab_cte('account_features')}, inst AS ({_instances_sql()})
SELECT r.file_name, r.line_no, r.id, {', '.join(f'coalesce(v_{c}.vocab_id, -1) AS {c}' for c in STRINGS)}
FROM inst r
{_vocab_joins()}"""

MINMAX_SCALE_SQL = f"""WITH {_stats_cte('account_features')}
SELECT r.id, {', '.join(f'{_minmax_sql(c)} AS {c}_0_1' for c in NUMERICS)}
FROM account_features r CROSS JOIN stats"""

ZSCORE_SCALE_SQL = f"""WITH {_stats_cte('account_features')}
SELECT r.id, {', '.join(f'{_z_sql(c)} AS {c}_z' for c in NUMERICS)}
FROM account_features r CROSS JOIN stats"""

SUM_TO_AVERAGE_SQL = f"""SELECT r.id, {', '.join(f'{_avg_sql(s)} AS {s[:-4]}_avg' for s in SUMS)}
FROM account_features r"""

FEATURE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({_valid_sql(c)}) AS BIGINT) AS n_values,
       CAST(count(*) - count({_valid_sql(c)}) AS BIGINT) AS n_missing,
       min({_valid_sql(c)}) AS min, max({_valid_sql(c)}) AS max, avg({_valid_sql(c)}) AS mean,
       stddev_pop({_valid_sql(c)}) AS stddev_pop FROM account_features"""
    for c in NUMERICS
)

AUTOMATIC_FEATURE_TRANSFORM_SQL = f"""WITH {_vocab_cte('account_features')}, {_stats_cte('account_features')}
SELECT {_transformed_select([])}
FROM account_features r CROSS JOIN stats
{_vocab_joins()}"""

_TRAIN_ROWS = f"(SELECT * FROM account_features WHERE {_split_sql()} = 'train')"

FEATURE_PREPARATION_SQL = f"""WITH {_vocab_cte(_TRAIN_ROWS)}, {_stats_cte(_TRAIN_ROWS)},
src AS (SELECT {_split_sql()} AS split, * FROM account_features)
SELECT {_transformed_select(['r.split AS split'])}
FROM src r CROSS JOIN stats
{_vocab_joins()}"""

TRANSFORM_SAVE_AND_RELOAD_SQL = f"""WITH {_vocab_cte(_TRAIN_ROWS)}, {_stats_cte(_TRAIN_ROWS)},
src AS (SELECT * FROM account_features WHERE {_split_sql()} = 'eval')
SELECT {_transformed_select([])}
FROM src r CROSS JOIN stats
{_vocab_joins()}"""


def _wide_deep_sql() -> str:
    sizes = "sizes AS (SELECT " + ", ".join(
        f"(SELECT count(*) FROM vocab WHERE column_name = '{c}') AS n_{c}" for c in STRINGS
    ) + ")"
    offsets = []
    for i, c in enumerate(STRINGS):
        prior = " + ".join(f"n_{p}" for p in STRINGS[:i]) or "0"
        offsets.append(f"CASE WHEN t.{c} >= 0 THEN CAST({prior} AS BIGINT) + t.{c} END")
    total = " + ".join(f"n_{c}" for c in STRINGS)
    deep = []
    for c in NUMERICS:
        deep += [f"coalesce(t.{c}_0_1, 0.0)", f"coalesce(t.{c}_z, 0.0)"]
    deep += [f"coalesce(t.{s[:-4]}_avg, 0.0)" for s in SUMS]
    return f"""WITH {_vocab_cte('account_features')}, {_stats_cte('account_features')}, {sizes},
t AS (SELECT {_transformed_select([])} FROM account_features r CROSS JOIN stats
{_vocab_joins()})
SELECT t.id, t.y,
  list_filter([{', '.join(offsets)}], lambda x: x IS NOT NULL) AS wide,
  CAST({total} AS BIGINT) AS wide_size,
  [{', '.join(deep)}] AS deep
FROM t CROSS JOIN sizes"""


WIDE_DEEP_ASSEMBLY_SQL = _wide_deep_sql()


def _skew_sql() -> str:
    string = """SELECT '{c}' AS column_name, (SELECT avg((NOT coalesce({t}, false))::INT) FROM account_features) AS train_missing,
       avg((NOT coalesce({t}, false))::INT) AS instance_missing,
       avg(CASE WHEN {t} THEN ({c} NOT IN (SELECT token FROM vocab WHERE column_name = '{c}'))::INT END) AS unseen,
       CAST(NULL AS DOUBLE) AS mean_z FROM inst"""
    number = """SELECT '{c}', (SELECT avg(({v} IS NULL)::INT) FROM account_features), avg(({v} IS NULL)::INT),
       avg(({v} < lo_{c} OR {v} > hi_{c})::INT), avg({z}) FROM inst CROSS JOIN stats"""
    parts = [string.format(c=c, t=_token_sql(c)) for c in STRINGS]
    parts += [number.format(c=c, v=_valid_sql(c), z=_z_sql(c, "inst")) for c in NUMERICS]
    return f"WITH {_vocab_cte('account_features')}, {_stats_cte('account_features')}, inst AS ({_instances_sql()})\n" + (
        "\nUNION ALL\n".join(parts)
    )


FEATURE_SKEW_REPORT_SQL = _skew_sql()
