"""Time-ordered operations within a series, split by time so hot series scale.

A series' *observations* are its rows in ts_utc order with equal times
collapsed to one row by the tie rule (higher funding rate first, NaN above
every number, then the greater remaining columns, nulls lowest).

Sequential logic (previous observation, runs of consecutive observations)
would normally need a window over the whole series, which puts a hot series
into a single task.  Here every window is partitioned by series *and* a
fixed time chunk; the first row of each chunk takes its predecessor from a
small per-chunk summary (one row per series and chunk), ordered with a
window over chunks only.  Results are exact for any chunk width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundingspark.functions.columns import extreme_and_liquid, preferred_row_key
from fundingspark.operators.recency import SERIES, newest_per_series
from fundingspark.schema import CANONICAL_COLUMNS, DEFAULT_ABS_APY, DEFAULT_MIN_VOL
from fundingspark.session import checkpoint_root, materialize, new_work_dir

DEFAULT_CHUNK_MINUTES = 60


def observations(funding: DataFrame) -> DataFrame:
    """One row per series and ts_utc, chosen by the tie rule (partial aggregate)."""
    return newest_per_series(funding.select(*CANONICAL_COLUMNS), keys=SERIES + ["ts_utc"])


def time_chunk(ts: str | Column = "ts_utc", minutes: int = DEFAULT_CHUNK_MINUTES) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(minutes) * 60_000_000)).cast("bigint")


def chunked_observations(funding: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Observations with their time chunk ``_chunk``, hash-partitioned by (series, chunk).

    Rows are shuffled once by (series, chunk); collapsing equal times and
    every later window per (series, chunk) then reuse that partitioning, and
    a hot series is spread over as many tasks as it has chunks.
    """
    rows = funding.select(*CANONICAL_COLUMNS).withColumn("_chunk", time_chunk("ts_utc", chunk_minutes))
    best = (
        rows.repartition(*SERIES, "_chunk")
        .groupBy(*SERIES, "_chunk", "ts_utc")
        .agg(F.max(preferred_row_key()).alias("_best"))
    )
    return best.select(
        *[(F.col(c) if c in SERIES + ["ts_utc"] else F.col(f"_best.{c}")).alias(c) for c in CANONICAL_COLUMNS],
        "_chunk",
    )


def with_previous(
    obs: DataFrame,
    cols: list[str],
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
    keys: list[str] | None = None,
) -> DataFrame:
    """Add ``prev``: a struct of ts_utc and ``cols`` of the previous row of its key.

    Rows are ordered by ts_utc within ``keys`` (default: the series), and
    ``prev`` is null for a key's first row.  Uses the ``_chunk`` column of
    ``chunked_observations`` when present.
    """
    keys = keys or SERIES
    o = obs if "_chunk" in obs.columns else obs.withColumn("_chunk", time_chunk("ts_utc", chunk_minutes))
    payload = F.struct(F.col("ts_utc"), *[F.col(c) for c in cols])
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("ts_utc")
    o = o.withColumn("_prev", F.lag(payload).over(in_chunk))
    tails = o.groupBy(*keys, "_chunk").agg(F.max(payload).alias("_tail"))
    carry = tails.select(
        *keys,
        "_chunk",
        F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry"),
    )
    return (
        o.join(carry, [*keys, "_chunk"], "left")
        .withColumn("prev", F.coalesce("_prev", "_carry"))
        .drop("_prev", "_carry")
    )


def with_run_start(
    obs: DataFrame, flag: str, chunk_minutes: int = DEFAULT_CHUNK_MINUTES
) -> DataFrame:
    """Add ``run_start_ts`` to rows where ``flag`` holds: start of their run.

    A run is a maximal sequence of consecutive observations with the flag
    set; a flagged row starts one when its predecessor's flag is not set.

    One window per (series, chunk) finds the starts among each chunk's later
    rows and their running maximum.  Whether a chunk's first row starts a run
    depends on the previous chunk's last flag, which one window over the
    per-chunk summaries supplies together with the latest start of all
    earlier chunks; a single join brings both back.
    """
    o = obs if "_chunk" in obs.columns else obs.withColumn("_chunk", time_chunk("ts_utc", chunk_minutes))
    in_chunk = Window.partitionBy(*SERIES, "_chunk").orderBy("ts_utc")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_flag = F.lag(F.col(flag)).over(in_chunk)
    is_first = F.row_number().over(in_chunk) == 1
    o = o.withColumn("_first", is_first).withColumn(
        "_start_rest",
        F.when(~F.col("_first") & F.col(flag) & ~prev_flag, F.col("ts_utc")),
    )
    o = o.withColumn("_latest_rest", F.max("_start_rest").over(running))
    summary = o.groupBy(*SERIES, "_chunk").agg(
        F.min(F.struct("ts_utc", flag)).alias("_head"),
        F.max(F.struct("ts_utc", flag)).alias("_tail"),
        F.max("_start_rest").alias("_rest_max"),
    )
    by_chunk = Window.partitionBy(*SERIES).orderBy("_chunk")
    head_starts = F.col(f"_head.{flag}") & ~F.coalesce(
        F.lag(F.col(f"_tail.{flag}")).over(by_chunk), F.lit(False)
    )
    summary = summary.withColumn(
        "_head_start", F.when(head_starts, F.col("_head.ts_utc"))
    ).withColumn("_chunk_latest", F.greatest("_rest_max", "_head_start"))
    carry = summary.select(
        *SERIES,
        "_chunk",
        "_head_start",
        F.max("_chunk_latest")
        .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        o.join(carry, [*SERIES, "_chunk"], "left")
        .withColumn(
            "run_start_ts",
            F.when(F.col(flag), F.coalesce("_latest_rest", "_head_start", "_carry")),
        )
        .drop("_first", "_start_rest", "_latest_rest", "_head_start", "_carry", "_chunk")
    )


def flagged_observations(
    funding: DataFrame,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
    chunked: DataFrame | None = None,
) -> DataFrame:
    """Observations with ``hot`` (extreme and liquid) and their run's start.

    ``chunked`` may pass already computed ``chunked_observations``.
    """
    obs = chunked if chunked is not None else chunked_observations(funding, chunk_minutes)
    obs = obs.withColumn("hot", extreme_and_liquid(abs_apy, min_vol))
    return with_run_start(obs, "hot", chunk_minutes)


def anomaly_episodes(
    funding: DataFrame,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
    chunked: DataFrame | None = None,
) -> DataFrame:
    """One row per run of extreme, liquid observations: span, length and peak.

    The per-run aggregate combines partially, so even a run holding a large
    share of all rows never gathers in one task.
    """
    runs = flagged_observations(funding, abs_apy, min_vol, chunk_minutes, chunked).filter("hot")
    g = runs.groupBy(*SERIES, "run_start_ts").agg(
        F.max("ts_utc").alias("end_ts"),
        F.count(F.lit(1)).alias("n_obs"),
        F.min(F.struct((-F.abs("apy_norm")).alias("k"), F.col("ts_utc"))).alias("_peak"),
    )
    return g.select(
        *SERIES,
        F.col("run_start_ts").alias("start_ts"),
        "end_ts",
        "n_obs",
        (-F.col("_peak.k")).alias("peak_abs_apy"),
        F.col("_peak.ts_utc").alias("peak_ts"),
    )


def top_anomalous_series(episodes: DataFrame, k: int = 20) -> DataFrame:
    """The k series with the most observations in runs; ranked, ties by key."""
    per_series = episodes.groupBy(*SERIES).agg(
        F.sum("n_obs").cast("bigint").alias("anomalous_obs"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    order = [F.col("anomalous_obs").desc(), F.col("exchange"), F.col("symbol_canonical")]
    top = per_series.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def anomaly_alerts(
    funding: DataFrame,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = 3,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
) -> DataFrame:
    """One alert per run reaching persist_n observations, at its persist_n-th one.

    ``row_number() <= persist_n`` within a run limits each map task to
    persist_n rows per run before the shuffle.
    """
    runs = flagged_observations(funding, abs_apy, min_vol, chunk_minutes).filter("hot")
    w = Window.partitionBy(*SERIES, "run_start_ts").orderBy("ts_utc")
    ranked = runs.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= int(persist_n))
    return ranked.filter(F.col("_n") == int(persist_n)).select(
        *SERIES,
        "run_start_ts",
        F.col("ts_utc").alias("alert_ts"),
        "apy_norm",
    )


def anomaly_runs(
    funding: DataFrame,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = 3,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
    folder: str | None = None,
) -> DataFrame:
    """Every run: its start, the observation that ended it, and its alert.

    ``closed_ts`` is null for a run that lasts to the end of its series;
    ``alert_ts`` and ``apy_norm`` are those of the persist_n-th observation,
    null for shorter runs.  Observations with their run are written once, to
    ``folder`` if given.
    """
    flagged = flagged_observations(funding, abs_apy, min_vol, chunk_minutes)
    flagged = materialize(flagged.select(*SERIES, "ts_utc", "apy_norm", "hot", "run_start_ts"), "flagged", folder)
    steps = with_previous(flagged, ["run_start_ts"], chunk_minutes)
    closed = F.when(F.col("run_start_ts").isNull(), F.col("ts_utc"))
    runs = (
        steps.withColumn("run_start_ts", F.coalesce("run_start_ts", "prev.run_start_ts"))
        .withColumn("closed_ts", closed)
        .filter(F.col("run_start_ts").isNotNull())
    )
    spans = runs.groupBy(*SERIES, "run_start_ts").agg(F.min("closed_ts").alias("closed_ts"))
    w = Window.partitionBy(*SERIES, "run_start_ts").orderBy("ts_utc")
    ranked = runs.filter("hot").withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= int(persist_n))
    alerts = ranked.filter(F.col("_n") == int(persist_n)).select(
        *SERIES, "run_start_ts", F.col("ts_utc").alias("alert_ts"), "apy_norm"
    )
    return spans.join(alerts, [*SERIES, "run_start_ts"], "left")


def interval_changes(funding: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Observations whose epoch length differs from the previous observation's."""
    p = with_previous(chunked_observations(funding, chunk_minutes), ["funding_interval_h"], chunk_minutes)
    return p.filter(
        F.col("prev").isNotNull()
        & (F.col("prev.funding_interval_h") != F.col("funding_interval_h"))
    ).select(
        *SERIES,
        "ts_utc",
        F.col("prev.funding_interval_h").alias("old_h"),
        F.col("funding_interval_h").alias("new_h"),
    )


def reversion_ar1_fit(
    funding: DataFrame, min_pairs: int = 30, chunk_minutes: int = DEFAULT_CHUNK_MINUTES
) -> DataFrame:
    """AR(1) fit y = a + b x of consecutive annualised values, per series.

    half_life_obs = ln(0.5) / ln(b) for 0 < b < 1.  A series whose x values
    are all equal has no slope: a, b and the half-life are null.
    """
    p = with_previous(chunked_observations(funding, chunk_minutes), ["apy_norm"], chunk_minutes)
    pairs = p.filter(
        F.col("prev").isNotNull() & ~F.isnan("prev.apy_norm") & ~F.isnan("apy_norm")
    ).select(*SERIES, F.col("prev.apy_norm").alias("x"), F.col("apy_norm").alias("y"))
    fit = pairs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.var_pop("x").alias("_vx"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    b = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return (
        fit.filter(F.col("n_pairs") >= int(min_pairs))
        .withColumn("b", b)
        .select(
            *SERIES,
            "n_pairs",
            (F.col("_my") - F.col("b") * F.col("_mx")).alias("a"),
            "b",
            F.when((F.col("b") > 0) & (F.col("b") < 1), F.log(F.lit(0.5)) / F.log("b")).alias(
                "half_life_obs"
            ),
        )
    )


def with_series_index(obs: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Add ``_i``: the 0-based position of each row in its series' time order.

    Row numbers within (series, chunk) plus the number of rows of all
    earlier chunks, carried by a window over per-chunk counts.
    """
    o = obs if "_chunk" in obs.columns else obs.withColumn("_chunk", time_chunk("ts_utc", chunk_minutes))
    o = o.withColumn(
        "_k", F.row_number().over(Window.partitionBy(*SERIES, "_chunk").orderBy("ts_utc")) - 1
    )
    counts = o.groupBy(*SERIES, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*SERIES).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *SERIES, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    return (
        o.join(offsets, [*SERIES, "_chunk"])
        .withColumn("_i", (F.col("_off") + F.col("_k")).cast("bigint"))
        .drop("_k", "_off")
    )


def anomaly_half_life(
    funding: DataFrame,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
) -> DataFrame:
    """Time from each run's peak to the first later observation at half the peak.

    For each run of ``anomaly_episodes``, half_ts is the first observation of
    the series after peak_ts (inside or after the run, NaN skipped) with
    |apy_norm| <= peak_abs_apy / 2; null when none exists.

    The search pairs no run with rows.  Non-NaN observations get their
    position in the series; minima of |apy_norm| over aligned blocks of
    1, 2, 4, ... positions are written once per level.  The first block after
    the peak holding a small enough value is found with one join of runs x
    levels (the right-hand sibling blocks, in position order), then one join
    per level descends to the position, reading only that level's minima.
    """
    spark = funding.sparkSession
    checkpoint_root(spark)
    chunked = materialize(chunked_observations(funding, chunk_minutes), "observations")
    episodes = anomaly_episodes(funding, abs_apy, min_vol, chunk_minutes, chunked)
    valid = chunked.filter(~F.isnan("apy_norm")).select(
        *SERIES, "ts_utc", F.abs("apy_norm").alias("v"), "_chunk"
    )
    indexed = materialize(with_series_index(valid, chunk_minutes).drop("_chunk"), "positions")
    runs = episodes.select(
        *SERIES,
        "start_ts",
        "peak_ts",
        "peak_abs_apy",
        (F.col("peak_abs_apy") / F.lit(2.0)).alias("thr"),
    )
    top = indexed.agg(F.max("_i").alias("m")).first()["m"]
    minutes = (F.unix_micros("half_ts") - F.unix_micros("peak_ts")).cast("double") / F.lit(60e6)
    if top is None:
        return runs.select(
            *SERIES, "start_ts", "peak_ts", "peak_abs_apy",
            F.lit(None).cast("timestamp").alias("half_ts"), F.lit(None).cast("double").alias("half_life_minutes"),
        )
    n_levels = int(top).bit_length() + 1

    # Block minima per level, each level built from the one below it.
    blocks_root = new_work_dir(spark, "position-blocks")
    level = indexed.select(*SERIES, F.col("_i").alias("block"), F.col("v").alias("m"))
    level.withColumn("level", F.lit(0)).write.partitionBy("level").parquet(blocks_root)
    for k in range(1, n_levels):
        below = spark.read.parquet(blocks_root).filter(F.col("level") == k - 1)
        (
            below.groupBy(*SERIES, F.shiftright("block", 1).alias("block"))
            .agg(F.min("m").alias("m"))
            .withColumn("level", F.lit(k))
            .write.mode("append")
            .partitionBy("level")
            .parquet(blocks_root)
        )
    blocks = spark.read.parquet(blocks_root)

    queries = runs.join(
        indexed.select(*SERIES, F.col("ts_utc").alias("peak_ts"), F.col("_i").alias("i0")),
        [*SERIES, "peak_ts"],
    ).checkpoint()

    # Ascent: right-hand sibling blocks after the peak, smallest level first.
    siblings = (
        queries.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1))))
        .withColumn("own", F.expr("shiftright(i0, level)"))
        .filter(F.col("own") % 2 == 0)
        .withColumn("block", F.col("own") + 1)
    )
    hits = siblings.join(blocks, [*SERIES, "level", "block"]).filter(F.col("m") <= F.col("thr"))
    found = (
        hits.groupBy(*SERIES, "start_ts", "thr")
        .agg(F.min(F.struct("level", "block")).alias("f"))
        .select(*SERIES, "start_ts", "thr", F.col("f.level").alias("level"), F.col("f.block").alias("block"))
        .checkpoint()
    )

    # Descent: one level per step, reading only the minima of the level below.
    # Runs at other levels get a null join key and pass through unchanged, so
    # the steps form one chain of joins evaluated in a single job.
    for k in range(n_levels - 1, 0, -1):
        child = blocks.filter(F.col("level") == k - 1).select(
            *SERIES, F.col("block").alias("_left"), F.col("m").alias("_lm")
        )
        here = F.col("level") == k
        found = (
            found.withColumn("_left", F.when(here, F.col("block") * 2))
            .join(child, [*SERIES, "_left"], "left")
            .select(
                *SERIES,
                "start_ts",
                "thr",
                F.when(here, F.lit(k - 1)).otherwise(F.col("level")).alias("level"),
                F.when(
                    here,
                    F.when(F.col("_lm") <= F.col("thr"), F.col("_left")).otherwise(F.col("_left") + 1),
                )
                .otherwise(F.col("block"))
                .alias("block"),
            )
        )

    half = found.join(
        indexed.select(*SERIES, F.col("_i").alias("block"), F.col("ts_utc").alias("half_ts")),
        [*SERIES, "block"],
    ).select(*SERIES, "start_ts", "half_ts")
    return runs.join(half, [*SERIES, "start_ts"], "left").select(
        *SERIES, "start_ts", "peak_ts", "peak_abs_apy", "half_ts", minutes.alias("half_life_minutes")
    )
