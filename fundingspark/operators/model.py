"""Predict whether a new funding anomaly will persist.

A *new anomaly* is the first observation of a run of extreme, liquid
funding (see ``anomaly_episodes``).  It *persists* when its run reaches
``persist_n`` observations, which is when the desk would act on it.
Features are what is known at that first observation: the size and sign of
the annualised rate, the epoch length, liquidity, the mark-to-index basis,
and the venue.  A logistic regression (Spark ML, trained with distributed
aggregation over the rows) is fitted on runs starting before a time cutoff
and scored on the later runs, so the held-out score shows how well the
model generalises forward in time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.operators.recency import SERIES
from fundingspark.operators.sequence import DEFAULT_CHUNK_MINUTES, flagged_observations
from fundingspark.schema import DEFAULT_ABS_APY, DEFAULT_MIN_VOL, DEFAULT_PERSIST_N
from fundingspark.session import checkpoint_root

NUMERIC_FEATURES = [
    "log_abs_apy",
    "positive",
    "interval_h",
    "log_volume",
    "log_oi",
    "abs_basis_bps",
]


def anomaly_starts(
    funding: DataFrame,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
) -> DataFrame:
    """One row per run: features at its first observation and whether it persisted."""
    runs = flagged_observations(funding, abs_apy, min_vol, chunk_minutes).filter("hot")
    lengths = runs.groupBy(*SERIES, "run_start_ts").agg(F.count(F.lit(1)).alias("n_obs"))
    first = runs.filter(F.col("ts_utc") == F.col("run_start_ts"))
    basis = F.try_divide(F.col("mark_price") - F.col("index_price"), F.col("index_price"))
    return first.join(lengths, [*SERIES, "run_start_ts"]).select(
        *SERIES,
        F.col("run_start_ts").alias("start_ts"),
        F.log1p(F.abs("apy_norm")).alias("log_abs_apy"),
        (F.col("apy_norm") > 0).cast("double").alias("positive"),
        F.col("funding_interval_h").cast("double").alias("interval_h"),
        F.log1p(F.coalesce(F.col("volume_24h_usd"), F.lit(0.0))).alias("log_volume"),
        F.log1p(F.coalesce(F.nanvl("open_interest_usd", F.lit(0.0)), F.lit(0.0))).alias("log_oi"),
        F.coalesce(F.abs(basis) * F.lit(1e4), F.lit(0.0)).alias("abs_basis_bps"),
        (F.col("n_obs") >= int(persist_n)).cast("double").alias("persisted"),
    )


def persistence_model(train_fraction: float = 0.7, reg_param: float = 0.01) -> Pipeline:
    venue = StringIndexer(inputCol="exchange", outputCol="venue_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["venue_idx"], outputCols=["venue_vec"], handleInvalid="keep")
    features = VectorAssembler(
        inputCols=NUMERIC_FEATURES + ["venue_vec"], outputCol="features", handleInvalid="keep"
    )
    lr = LogisticRegression(labelCol="persisted", featuresCol="features", regParam=reg_param)
    return Pipeline(stages=[venue, onehot, features, lr])


def anomaly_persistence_predictions(
    funding: DataFrame,
    train_fraction: float = 0.7,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """Held-out runs with the predicted probability that each persists.

    Runs starting before the ``train_fraction`` quantile of start times train
    the model; the later runs are scored.  A history without runs to train on gives no rows.  Columns: exchange,
    symbol_canonical, start_ts, p_persist, predicted, persisted.
    """
    checkpoint_root(funding.sparkSession)
    starts = anomaly_starts(funding, abs_apy, min_vol, persist_n).checkpoint()
    t = starts.select(F.unix_micros("start_ts").cast("double").alias("t"))
    cutoff = t.approxQuantile("t", [float(train_fraction)], 0.001)
    cut = F.lit(cutoff[0] if cutoff else 0.0)
    is_train = F.unix_micros("start_ts").cast("double") < cut
    train, test = starts.filter(is_train), starts.filter(~is_train)
    if train.isEmpty():
        return starts.limit(0).select(
            *SERIES,
            "start_ts",
            F.lit(None).cast("double").alias("p_persist"),
            F.lit(None).cast("boolean").alias("predicted"),
            (F.col("persisted") == 1.0).alias("persisted"),
        )
    model = persistence_model().fit(train)
    scored = model.transform(test)
    p = vector_to_array("probability")[1]
    return scored.select(
        *SERIES,
        "start_ts",
        p.alias("p_persist"),
        (p >= 0.5).alias("predicted"),
        (F.col("persisted") == 1.0).alias("persisted"),
    )
