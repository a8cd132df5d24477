"""Models over hourly temperature: pairwise correlation, diurnal-profile clustering,
next-hour forecasting and per-station anomaly scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherwire.operators.stations import local_wall
from weatherwire.spec import DEFAULT_ZONE

_CORR_SCHEMA = T.StructType([
    T.StructField("channel_a", T.LongType()),
    T.StructField("channel_b", T.LongType()),
    T.StructField("n_hours", T.LongType()),
    T.StructField("correlation", T.DoubleType()),
])


def _block_gram(min_hours: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        diag = right.empty
        if diag:
            right = left
        xl = left.pivot_table(index="hour", columns="channel_id", values="_v", aggfunc="first")
        xr = right.pivot_table(index="hour", columns="channel_id", values="_v", aggfunc="first")
        hours = xl.index.union(xr.index)
        xl, xr = xl.reindex(hours), xr.reindex(hours)
        ml, mr = xl.notna().to_numpy(float), xr.notna().to_numpy(float)
        vl, vr = np.nan_to_num(xl.to_numpy(float)), np.nan_to_num(xr.to_numpy(float))
        n = ml.T @ mr
        sx, sy = vl.T @ mr, ml.T @ vr
        sxx, syy = (vl * vl).T @ mr, ml.T @ (vr * vr)
        sxy = vl.T @ vr
        with np.errstate(divide="ignore", invalid="ignore"):
            vx = n * sxx - sx * sx
            vy = n * syy - sy * sy
            cov = n * sxy - sx * sy
            corr = cov / np.sqrt(vx * vy)
        flat_x = vx <= 1e-9 * np.maximum(n * sxx, 1e-300)
        flat_y = vy <= 1e-9 * np.maximum(n * syy, 1e-300)
        corr = np.where(flat_x | flat_y, np.nan, np.clip(corr, -1.0, 1.0))
        a_ids, b_ids = xl.columns.to_numpy(), xr.columns.to_numpy()
        ii, jj = np.nonzero(n >= min_hours)
        out = pd.DataFrame({
            "channel_a": a_ids[ii].astype("int64"),
            "channel_b": b_ids[jj].astype("int64"),
            "n_hours": n[ii, jj].astype("int64"),
            "correlation": corr[ii, jj],
        })
        out = out[out["channel_a"] < out["channel_b"]]
        out["correlation"] = out["correlation"].astype(object).where(out["correlation"].notna(), None)
        return out

    return run


def pairwise_correlation(hourly: DataFrame, min_hours: int = 24, block: int = 128) -> DataFrame:
    """Pearson correlation of hourly means for every channel pair a < b sharing at
    least ``min_hours`` hours.

    Channels are split into blocks of ``block`` ids; each (block, block) pair is one
    Arrow group in which the sums over common hours of all its channel pairs come
    from a handful of matrix products. Rows are replicated once per block, never
    once per pair, and no per-hour pair list is built."""
    ids = hourly.select("channel_id").distinct()
    ids = ids.withColumn("_r", F.dense_rank().over(Window.orderBy("channel_id")) - 1)
    ids = ids.withColumn("_blk", (F.col("_r") / block).cast("int")).withColumn(
        "_nb", F.max("_blk").over(Window.partitionBy()) + 1
    )
    centred = hourly.join(ids.select("channel_id", "_blk", "_nb"), "channel_id").withColumn(
        "_v", F.col("mean_value") - F.avg("mean_value").over(Window.partitionBy("channel_id"))
    )
    as_left = centred.select(
        "*", F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_pj")
    ).select("channel_id", "hour", "_v", F.col("_blk").alias("_bi"), F.col("_pj").alias("_bj"), F.lit(0).alias("_side"))
    as_right = centred.where(F.col("_blk") > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_blk") - 1)).alias("_pi")
    ).select("channel_id", "hour", "_v", F.col("_pi").alias("_bi"), F.col("_blk").alias("_bj"), F.lit(1).alias("_side"))
    rows = as_left.unionByName(as_right)
    return rows.groupBy("_bi", "_bj").applyInPandas(_block_gram(min_hours), _CORR_SCHEMA)


def cluster_profiles(climatology_temp: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means (Spark ML) on each station's 24-value diurnal temperature profile;
    stations missing an hour do not take part. Labels are dense 0..k'-1."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    hours = list(range(24))
    # 24 rows a station, read by the count, every step of the fit and the prediction
    usual = climatology_temp.select("channel_id", "local_hour", "mean_value").checkpoint()
    prof = usual.groupBy("channel_id").pivot("local_hour", hours).agg(F.first("mean_value"))
    cols = [str(h) for h in hours]
    prof = prof.dropna(subset=cols)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof).select("channel_id", "features")
    n = vec.count()
    if n == 0:
        return vec.select("channel_id", F.lit(0).alias("cluster")).limit(0)
    kk = max(1, min(k, n))
    if kk == 1:
        return vec.select("channel_id", F.lit(0).alias("cluster"))
    model = KMeans(k=kk, seed=seed, maxIter=200, tol=0.0, initMode="k-means||").fit(vec)
    pred = model.transform(vec)
    dense = F.dense_rank().over(Window.orderBy("prediction")) - 1
    return pred.select("channel_id", dense.cast("int").alias("cluster"))


def forecast_next_hour(hourly_temp: DataFrame, zones: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Next-hour mean temperature per channel.

    Features of hour t: the previous hour's mean, the station's climatological
    change from the previous to this local hour of day, and the previous hour's
    departure from its climatology. A linear model (Spark ML) of the change from
    the previous hour is fitted on hours before the cutoff (14 days before the
    latest hour); climatology also comes only from those hours. If the model does
    not beat persistence on the last week before the cutoff, persistence is used."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    h = hourly_temp.select("channel_id", "hour", F.col("mean_value").alias("y"))
    h = h.join(zones, "channel_id", "left").withColumn(
        "zone", F.coalesce("zone", F.lit(DEFAULT_ZONE))
    ).withColumn("lh", F.hour(local_wall(F.col("hour"), F.col("zone"))))
    latest = hourly_temp.agg(F.max("hour")).first()[0]  # one scalar: the newest hour
    if latest is None:
        return hourly_temp.select("channel_id", "hour", F.col("mean_value").alias("actual"),
                                  F.col("mean_value").alias("predicted")).limit(0)
    h = h.withColumn("_cut", F.lit(latest) - F.make_dt_interval(days=F.lit(holdout_days)))
    prev = h.select("channel_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("y").alias("y_prev"))
    d = h.join(prev, ["channel_id", "hour"])
    train_src = h.where(F.col("hour") < F.col("_cut"))
    clim = train_src.groupBy("channel_id", "lh").agg(F.avg("y").alias("clim"))
    clim_prev = clim.select("channel_id", ((F.col("lh") + 1) % 24).alias("lh"), F.col("clim").alias("clim_prev"))
    d = d.join(clim, ["channel_id", "lh"], "left").join(clim_prev, ["channel_id", "lh"], "left")
    d = d.withColumn("f_diurnal", F.coalesce(F.col("clim") - F.col("clim_prev"), F.lit(0.0))).withColumn(
        "f_anom", F.coalesce(F.col("y_prev") - F.col("clim_prev"), F.lit(0.0))
    ).withColumn("label", F.col("y") - F.col("y_prev"))
    feats = VectorAssembler(inputCols=["f_diurnal", "f_anom"], outputCol="features")
    # one row per channel and hour: materialized once, since fitting and scoring
    # read it several times
    d = feats.transform(d).checkpoint()
    train = d.where(F.col("hour") < F.col("_cut"))
    valid_from = F.col("_cut") - F.make_dt_interval(days=F.lit(7))
    fit_part = train.where(F.col("hour") < valid_from)
    val_part = train.where(F.col("hour") >= valid_from)
    test = d.where(F.col("hour") >= F.col("_cut"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)
    use_model = True
    if fit_part.limit(1).count() and val_part.limit(1).count():
        m0 = lr.fit(fit_part)
        scored = m0.transform(val_part)
        errs = scored.agg(
            F.avg(F.abs(F.col("y_prev") + F.col("prediction") - F.col("y"))).alias("m"),
            F.avg(F.abs(F.col("y_prev") - F.col("y"))).alias("p"),
        ).first()
        use_model = errs["m"] is not None and errs["m"] < errs["p"]
    if use_model and train.limit(1).count():
        model = lr.fit(train)
        out = model.transform(test).withColumn("predicted", F.col("y_prev") + F.col("prediction"))
    else:
        out = test.withColumn("predicted", F.col("y_prev"))
    return out.select("channel_id", "hour", F.col("y").alias("actual"), "predicted")


def anomaly_scores(elements_zoned: DataFrame, threshold: float = 4.0, min_n: int = 10) -> DataFrame:
    """Mergeable model: each station's mean and standard deviation per
    sensor and local hour of day, learned from its whole history; every reading is
    scored by its absolute z-score and flagged above ``threshold``."""
    lh = F.hour(local_wall(F.col("event_time"), F.col("zone")))
    e = elements_zoned.withColumn("local_hour", lh)
    v = F.col("Value").cast("double")
    # one row per channel, sensor and hour of day: materialized once, then joined
    model = e.groupBy("channel_id", "Sensor", "local_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(v).alias("_mu"), F.stddev_samp(v).alias("_sd")
    ).checkpoint()
    j = e.join(model, ["channel_id", "Sensor", "local_hour"], "inner")
    z = F.when((F.col("_n") >= min_n) & (F.col("_sd") > 0), F.abs(v - F.col("_mu")) / F.col("_sd"))
    return j.select(
        "channel_id", "Sensor", "entry_id", "event_time", "Value",
        z.alias("score"), F.coalesce(z > threshold, F.lit(False)).alias("anomaly"),
    )


def silent_estimates(hourly: DataFrame, days: int = 14, history_days: int = 28, groups: int = 16) -> DataFrame:
    """Hourly means of the last ``days`` days, each estimated as if its station had been
    silent since then: the station's usual value at that hour of the day, plus the median
    departure of other stations from theirs in that very hour.

    Stations are hashed into ``groups``; a station's estimates use the other groups only,
    so its own readings never enter them."""
    newest = hourly.agg(F.max(F.unix_seconds("hour"))).first()[0]
    cutoff = (newest or 0) - days * 86400
    at = F.unix_seconds("hour")
    h = hourly.withColumn("_of_day", F.pmod(F.floor(at / 3600), F.lit(24)))
    past = h.where(at < cutoff)
    usual = past.where(at >= cutoff - history_days * 86400).groupBy("channel_id", "_of_day").agg(
        F.median("mean_value").alias("_usual")
    )
    overall = past.groupBy("channel_id").agg(F.median("mean_value").alias("_overall"))
    silent = h.where(at >= cutoff).join(overall, "channel_id").join(usual, ["channel_id", "_of_day"], "left").select(
        "channel_id", "hour", F.col("mean_value").alias("actual"), F.coalesce("_usual", "_overall").alias("_base"),
        F.pmod(F.xxhash64("channel_id"), F.lit(groups)).alias("_group"),
    )
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")), lambda g: g != F.col("_group"))
    region = silent.select("hour", (F.col("actual") - F.col("_base")).alias("_off"), F.explode(others).alias("_group"))
    region = region.groupBy("hour", "_group").agg(F.median("_off").alias("_off"))
    return silent.join(region, ["hour", "_group"], "left").select(
        "channel_id", "hour", "actual", (F.col("_base") + F.coalesce("_off", F.lit(0.0))).alias("estimated")
    )
