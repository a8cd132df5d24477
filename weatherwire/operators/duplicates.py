"""Registry rows that describe one station under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weatherwire.operators.geo import EARTH_RADIUS_KM, _unit_vector, haversine_km
from weatherwire.streaming.runs import new_job_dir


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case, with single spaces between words."""
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))
    return names.map(lambda s: " ".join(bare(s).lower().split()), na_action="ignore")


def _written(df: DataFrame) -> DataFrame:
    """``df``, written to the shared folder and read again. A checkpoint would keep the
    planner's size estimate, which grows out of all bounds when each round joins twice."""
    folder = new_job_dir(df.sparkSession, "links")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(node, least)``: the smallest node that ``links`` (a, b) lead to from each node.

    Each round takes the smallest label around a node and then that label's own label,
    so that labels travel further with each round."""
    both = _written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")))
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), F.col("least").alias("_near")), "b").groupBy(F.col("a").alias("node")).agg(F.min("_near").alias("_near"))
        lower = labels.join(around, "node").select("node", F.col("least").alias("_before"), F.least("least", "_near").alias("_to"))
        jump = labels.select(F.col("node").alias("_to"), F.col("least").alias("_next"))
        labels = _written(lower.join(jump, "_to").select("node", F.least("_to", "_next").alias("least"), "_before"))
        if labels.where("least != _before").isEmpty():
            return labels.select("node", "least")


def _in_cells(points: DataFrame, reach: float, size: float) -> DataFrame:
    """``points`` once for each cube of edge ``size`` within ``reach`` of them."""
    for axis in "xyz":
        along = F.sequence(F.floor((F.col(axis) - reach) / size), F.floor((F.col(axis) + reach) / size))
        points = points.withColumn(f"cell_{axis}", F.explode(along))
    return points.drop("x", "y", "z")


def same_stations(listings: DataFrame, most_km: float = 1.0, most_edits: int = 2) -> DataFrame:
    """``(listing_id, station_id, listings)`` for each row of ``listings`` (listing_id,
    latitude, longitude, name). Rows at most ``most_km`` apart whose plain names differ by
    at most ``most_edits`` edits are linked; linked rows describe the station named after
    the smallest id. Rows without a name or coordinates are linked with nothing.

    Of a name cut into one piece more than there are edits, one piece stays whole, and it
    moves by no more places than there are edits. Only rows that share a cube and such a
    piece are compared, so a place where many stations are registered isn't compared
    pairwise. Rows equal in name and place count once."""
    rows = listings.select("listing_id", "latitude", "longitude", plain_name("name").alias("name")).checkpoint()
    finite = lambda c: F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False))
    place = ["name", "latitude", "longitude"]
    places = rows.where(finite("latitude") & finite("longitude") & F.col("name").isNotNull()).groupBy(*place).agg(F.min("listing_id").alias("node"))

    points = _unit_vector(places, "latitude", "longitude", "").withColumn("size", F.length("name"))
    reach = most_km / EARTH_RADIUS_KM * (1 + 1e-6) + 1e-12
    each = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high)))
    start = lambda piece: F.floor(F.col("of") * piece / (most_edits + 1)).cast("int")
    begin, length = start(F.col("piece")), start(F.col("piece") + 1) - start(F.col("piece"))
    text = lambda at: F.substring("name", at + 1, length).alias("text")
    key = ["cell_x", "cell_y", "cell_z", "of", "piece", "text"]

    shorter = _in_cells(points, 0.0, 4 * reach).withColumn("of", F.col("size")).withColumn("piece", each(0, most_edits))
    shorter = shorter.withColumn("text", text(begin)).select(*key, F.col("node").alias("b"), *[F.col(c).alias(f"b_{c}") for c in place])
    longer = _in_cells(points, reach, 4 * reach).withColumn("of", F.explode(F.sequence(F.greatest(F.lit(0), F.col("size") - most_edits), "size")))
    longer = longer.withColumn("piece", each(0, most_edits)).withColumn("shift", each(-most_edits, most_edits))
    at = begin + F.col("shift")
    longer = longer.where((at >= 0) & (at + length <= F.col("size"))).withColumn("text", text(at)).select(*key, F.col("node").alias("a"), *place)

    apart = haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_latitude"), F.col("b_longitude"))
    links = longer.join(shorter, key).where(
        (F.col("a") != F.col("b")) & (apart <= most_km) & (F.levenshtein("name", "b_name", most_edits) >= 0)
    )
    stations = places.join(smallest_linked(links), "node", "left").select(*place, F.coalesce("least", "node").alias("station_id"))
    named = rows.join(stations, place, "left").select("listing_id", F.coalesce("station_id", "listing_id").alias("station_id"))
    return named.join(named.groupBy("station_id").agg(F.count("*").alias("listings")), "station_id").select("listing_id", "station_id", "listings")
