"""Model-ready features from key/value tables, and the booking classifier.

Single-value features (one value per user and day) are joined as columns;
multi-value features (a comma-separated list per user and day) become one 0/1
column per vocabulary entry. Every sample is kept: a missing single-value feature
is NULL and a missing multi-value feature is all zeros.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AGENT_FLAG
from ..functions.text import has_token, split_list, token_count_and_first


def token_stats(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per row: number of tokens of the list and its first token."""
    n, first = token_count_and_first(F.col(value))
    return df.select(key, "d", n.alias("n_tokens"), first.alias("first_token"))


def vocabulary(df: DataFrame, col: str) -> list[str]:
    """The distinct values of ``col``, a lookup table's key (numbers in numeric order first).

    Its values name output columns, so they must be known when the plan is built.
    """
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda v: (not v.isdigit(), int(v) if v.isdigit() else 0, v))


def token_rows(df: DataFrame, value: str = "value", keys: Iterable[str] = ("key", "d")) -> DataFrame:
    """Long form of a list column: one row per distinct (key..., token) with a token.

    The form to use when the vocabulary is too large for one column per entry:
    it needs no vocabulary on the driver, and joins to a lookup table on ``token``.
    Empty tokens are dropped, repeats collapse.
    """
    keys = list(keys)
    tokens = F.explode(split_list(F.col(value))).alias("token")
    return df.select(*keys, tokens).where(F.col("token") != "").distinct()


def multi_hot(df: DataFrame, value: str, vocab: Iterable[str], prefix: str = "v",
              key: str = "key") -> DataFrame:
    """One 0/1 column per vocabulary entry, between the key and the day.

    Matching is exact on the split tokens; unknown tokens are ignored, repeats
    give 1 and an empty or NULL list gives all zeros. For vocabularies too
    large for columns use ``token_rows``.
    """
    tokens = split_list(F.col(value))
    cols = [has_token(tokens, v).alias(f"{prefix}{v}") for v in vocab]
    return df.select(key, *cols, "d")


def multi_hot_per_key(df: DataFrame, value: str, vocab: Iterable[str], prefix: str,
                      keys: list[str]) -> DataFrame:
    """Multi-hot per key: a token present in any of the key's rows gives 1.

    A max per column, so partial aggregation collapses the rows before the shuffle.
    """
    tokens = split_list(F.col(value))
    vocab = list(vocab)
    flags = df.select(*keys, *[has_token(tokens, v).alias(f"{prefix}{v}") for v in vocab])
    return flags.groupBy(*keys).agg(*[F.max(f"{prefix}{v}").alias(f"{prefix}{v}") for v in vocab])


@dataclass(frozen=True)
class SingleValues:
    """Single-value features of one table: output name -> column name or expression.

    The table holds at most one value per key and day; if it holds more, the
    greatest is taken.
    """
    table: DataFrame
    columns: dict


@dataclass(frozen=True)
class MultiValues:
    """A comma-separated list column of one table, encoded as ``prefix + entry`` 0/1 columns."""
    table: DataFrame
    column: str
    vocab: tuple
    prefix: str


def assemble_features(samples: DataFrame, single: Iterable[SingleValues] = (),
                      multi: Iterable[MultiValues] = (), keys: tuple = ("key", "d")) -> DataFrame:
    """Attaches single-value and multi-hot features to every sample, by key and day.

    Each feature table is read only from the first to the last sample day and reduced to one row
    per key and day before its left join, so no sample is lost or repeated. A
    missing single value is NULL; a missing list gives zeros.
    """
    keys = list(keys)
    first, last = samples.agg(F.min("d"), F.max("d")).first() if "d" in keys else (None, None)

    def scoped(t: DataFrame) -> DataFrame:
        return t.where(F.col("d").between(F.lit(first), F.lit(last))) if "d" in keys else t

    out = samples
    names: list[str] = []
    for spec in single:
        cols = {n: (F.col(c) if isinstance(c, str) else c) for n, c in spec.columns.items()}
        per_key = scoped(spec.table).groupBy(*keys).agg(*[F.max(c).alias(n) for n, c in cols.items()])
        out = out.join(per_key, keys, "left")
        names += list(cols)
    for spec in multi:
        hot = multi_hot_per_key(scoped(spec.table), spec.column, spec.vocab, spec.prefix, keys)
        out = out.join(hot, keys, "left")
        flags = [f"{spec.prefix}{v}" for v in spec.vocab]
        out = out.fillna(0, subset=flags)
        names += flags
    rest = [c for c in samples.columns if c not in keys]
    return out.select(*keys, *rest, *names)


def assemble_user_features(samples: DataFrame, profile: DataFrame, flags: DataFrame,
                           tags: DataFrame, tag_vocab: Iterable[str],
                           profile_cols: Iterable[str] = ("grade", "age_band", "city")) -> DataFrame:
    """Samples with profile columns, the agent flag and multi-hot tags of the sample day.

    ``is_agent`` is 1 when any of the user's flag rows that day holds exactly '1',
    0 when the user has flag rows that day but none does (a NULL value included),
    NULL when the user has no flag row that day; tags absent that day give zeros.
    """
    agent = F.coalesce(F.col("value") == F.lit(AGENT_FLAG), F.lit(False)).cast("int")
    return assemble_features(
        samples,
        single=[SingleValues(profile, {c: c for c in profile_cols}), SingleValues(flags, {"is_agent": agent})],
        multi=[MultiValues(tags, "value", tuple(tag_vocab), "tag_")])


def is_test_sample(key: str = "key") -> F.Column:
    """Held-out samples: keys ending in '0' or '1'."""
    return F.col(key).endswith("0") | F.col(key).endswith("1")


def train_booking_model(features: DataFrame, model_path: str, categorical=("grade", "age_band", "city"),
                        reg_param: float = 0.1, elastic_net: float = 0.0):
    """Fits a logistic-regression pipeline on the training rows and saves it to ``model_path``.

    Categorical columns are one-hot encoded (NULL and unseen values get their own
    slot); the other feature columns enter as numbers, NULL as 0 with an indicator
    for a known agent flag. L2 regularisation keeps the sparse city and tag columns
    from overfitting. The training rows are persisted while the stages fit, so the
    feature joins run once; a lost executor recomputes its part from the lineage.
    Returns the numeric feature columns scoring needs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    categorical = list(categorical)
    numeric = [c for c in features.columns if c not in ("key", "d", "label", *categorical)]
    train = _prepare(features.where(~is_test_sample()), numeric).persist()
    try:
        indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                                handleInvalid="keep")
        encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
        assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric + ["agent_known"],
                                    outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                elasticNetParam=elastic_net, maxIter=100)
        model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(model_path)
    return numeric


def _prepare(features: DataFrame, numeric: list[str]) -> DataFrame:
    out = features.withColumn("agent_known", F.col("is_agent").isNotNull().cast("double"))
    return out.fillna(0, subset=numeric).withColumn("label", F.col("label").cast("double"))


def score_booking_model(features: DataFrame, model_path: str, numeric: list[str]) -> DataFrame:
    """Loads the saved model and scores the held-out samples: key, d, label, score in [0, 1]."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    model = PipelineModel.load(model_path)
    test = _prepare(features.where(is_test_sample()), numeric)
    scored = model.transform(test)
    return scored.select("key", "d", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("score"))


def concat_vectors(df: DataFrame, key: str, vec: str, order_by: str) -> DataFrame:
    """Per key: the row count and the vectors appended in ``order_by`` order.

    The result holds every value of the group in one row, so the group's whole
    data meets in one task; use it for keys with bounded groups.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(vec).alias("v"))))
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), items.alias("items"))
    return out.select(key, "n", F.flatten(F.transform("items", lambda x: F.coalesce(
        x["v"], F.array().cast(df.schema[vec].dataType)))).alias("features"))
