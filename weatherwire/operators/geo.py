"""Station geometry: exact k-nearest neighbours without an all-pairs join, and
comparison of each station with its neighbours."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _unit_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumn(f"{prefix}x", F.cos(la) * F.cos(lo)).withColumn(
        f"{prefix}y", F.cos(la) * F.sin(lo)
    ).withColumn(f"{prefix}z", F.sin(la))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(df: DataFrame, size: float, prefix: str) -> DataFrame:
    return df.withColumn(
        f"{prefix}cell",
        F.struct(*[F.floor(F.col(f"{prefix}{a}") / size).cast("bigint").alias(a) for a in "xyz"]),
    )


#: Cubes aren't made smaller than a few metres.
SMALLEST_CELL = 1e-6


def _first_cell(points: DataFrame, size: float, most: int) -> float:
    """A cube edge of at most ``size`` with which about ``most`` stations lie in the fullest cube,
    so that a city full of stations isn't compared pairwise."""
    while size > SMALLEST_CELL:
        fullest = _cells(points, size, "").groupBy("cell").count().agg(F.max("count")).first()[0] or 0
        if fullest <= 2 * most:
            break
        size *= max((most / fullest) ** 0.5, 1 / 64)
    return size


def nearest(stations: DataFrame, k: int = 3, first_cell: float = 0.01) -> DataFrame:
    """(channel_id, rank, neighbor_id, distance_km) for the ``k`` nearest other stations.

    Stations are placed on the unit sphere and hashed into cubes of edge ``h``. A
    station is joined only with stations in its own and the 26 adjacent cubes; every
    station within chord distance ``h`` is among them, so once a station has at
    least ``k`` such candidates its top ``k`` is exact. Unresolved stations retry
    with a doubled ``h``; once ``h`` spans the sphere every station is resolved. The first
    ``h`` is ``first_cell`` or less, by the density of the stations.
    Each level is checkpointed so the plan does not grow with the levels."""
    pts = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "channel_id", "latitude", "longitude"
    )
    pts = _unit_vector(pts, "latitude", "longitude", "")
    h = _first_cell(pts, first_cell, 10 * k)
    total = Window.partitionBy()
    pts = pts.withColumn("_n", F.count(F.lit(1)).over(total))
    offsets = F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.lit(c).alias("z"))
        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)
    ])
    pending = pts
    found = None
    while True:
        last_level = h >= 2.0
        a = _cells(pending, h, "")
        b = _cells(pts.select(
            F.col("channel_id").alias("neighbor_id"), F.col("latitude").alias("nlat"),
            F.col("longitude").alias("nlon"), F.col("x").alias("nx"), F.col("y").alias("ny"),
            F.col("z").alias("nz"),
        ), h, "n")
        probe = a.select("*", F.explode(offsets).alias("_o")).withColumn(
            "_probe",
            F.struct(*[(F.col("cell")[c] + F.col("_o")[c]).alias(c) for c in "xyz"]),
        )
        pairs = probe.join(b, probe["_probe"] == b["ncell"]).where(
            F.col("channel_id") != F.col("neighbor_id")
        )
        chord = F.sqrt(
            F.pow(F.col("x") - F.col("nx"), 2) + F.pow(F.col("y") - F.col("ny"), 2)
            + F.pow(F.col("z") - F.col("nz"), 2)
        )
        pairs = pairs.withColumn("_chord", chord).withColumn(
            "distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("nlat"), F.col("nlon"))
        )
        need = F.least(F.lit(k), F.col("_n") - 1)
        w = Window.partitionBy("channel_id")
        sure = F.count_if(F.col("_chord") <= F.lit(h * (1 - 1e-9))).over(w)
        pairs = pairs.withColumn("_sure", sure).withColumn("_need", need)
        done = pairs.where((F.col("_sure") >= F.col("_need")) | F.lit(last_level))
        ranked = done.withColumn(
            "rank",
            F.row_number().over(w.orderBy(F.col("distance_km").asc(), F.col("neighbor_id").asc())),
        ).where(F.col("rank") <= k).select(
            "channel_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance_km"
        ).checkpoint()
        found = ranked if found is None else found.unionByName(ranked)
        if last_level:
            break
        resolved = ranked.select("channel_id").distinct()
        pending = pending.join(resolved, "channel_id", "left_anti").where(F.col("_n") > 1)
        pending = pending.checkpoint()
        if pending.isEmpty():
            break
        h *= 2.0
    return found


def neighbor_deviation(hourly_temp: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Per channel and hour: own mean vs the plain mean of the neighbours' means.

    Each hourly mean goes to the channels that it counts for: its own and those it is a
    neighbour of. So the hourly means are computed and read once."""
    lent = neighbors.select(F.col("neighbor_id").alias("channel_id"), F.col("channel_id").alias("_to"), F.lit(False).alias("_own"))
    own = neighbors.select("channel_id", F.col("channel_id").alias("_to"), F.lit(True).alias("_own")).distinct()
    means = hourly_temp.select("channel_id", "hour", "mean_value").join(lent.unionByName(own), "channel_id")
    agg = means.groupBy(F.col("_to").alias("channel_id"), "hour").agg(
        F.max(F.when(F.col("_own"), F.col("mean_value"))).alias("own_mean"),
        F.avg(F.when(~F.col("_own"), F.col("mean_value"))).alias("neighbor_mean"),
        F.count_if(~F.col("_own")).cast("int").alias("neighbors"),
    ).where(F.col("own_mean").isNotNull() & (F.col("neighbors") > 0))
    return agg.select(
        "channel_id", "hour", "own_mean", "neighbor_mean", "neighbors",
        (F.col("own_mean") - F.col("neighbor_mean")).alias("deviation"),
    )


__all__ = ["EARTH_RADIUS_KM", "haversine_km", "nearest", "neighbor_deviation"]
