"""Station registry: zone resolution, field-name mapping and registry checks."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.functions import trim_ws
from weatherwire.spec import DEFAULT_ZONE


@lru_cache(maxsize=1)
def _tz_names() -> tuple[str, ...]:
    """tz database names of the form Area/Location, plus UTC, from the runtime."""
    import zoneinfo

    names = {z for z in zoneinfo.available_timezones() if "/" in z}
    names.add("UTC")
    return tuple(sorted(names))


def zone_names(spark: SparkSession) -> DataFrame:
    """Valid zone names as a one-column table (a few hundred rows; fixed size)."""
    return spark.createDataFrame([(z,) for z in _tz_names()], "zone_name string")


def station_zones(stations: DataFrame, default_zone: str = DEFAULT_ZONE) -> DataFrame:
    """(channel_id, zone, zone_valid): the registered zone, trimmed, when it is a tz
    database name (Area/Location or UTC, case-sensitive), else ``default_zone``."""
    spark = stations.sparkSession
    names = F.broadcast(zone_names(spark))
    trimmed = stations.select("channel_id", trim_ws(F.col("zone")).alias("_z"), "zone")
    joined = trimmed.join(names, trimmed["_z"] == names["zone_name"], "left")
    return joined.select(
        "channel_id",
        F.coalesce(F.col("zone_name"), F.lit(default_zone)).alias("zone"),
        F.col("zone_name").isNotNull().alias("zone_valid"),
    )


def with_zone(
    messages: DataFrame, stations: DataFrame, default_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Attach each message's station zone (``default_zone`` when NULL, invalid or
    unregistered). The planner broadcasts the registry while its measured size allows
    it, and splits a busy channel's partition otherwise."""
    zones = station_zones(stations, default_zone).select("channel_id", F.col("zone").alias("_zone"))
    return messages.join(zones, ["channel_id"], "left") \
        .withColumn("zone", F.coalesce(F.col("_zone"), F.lit(default_zone))).drop("_zone")


def local_wall(instant: Column, zone: Column) -> Column:
    """Wall clock of the instant in a per-row zone."""
    return F.convert_timezone(None, zone, instant)


def field_name_rows(stations: DataFrame, n_fields: int = 6) -> DataFrame:
    """(channel_id, field, sensor): one row per payload field the registry names,
    the name trimmed with case and language kept."""
    idx = F.explode(F.sequence(F.lit(1), F.lit(n_fields))).alias("i")
    rows = stations.select("channel_id", "field_names", idx)
    name = trim_ws(F.element_at(F.col("field_names"), F.col("i")))
    return rows.where(F.size("field_names") >= F.col("i")).select(
        "channel_id",
        F.concat(F.lit("field"), F.col("i").cast("string")).alias("field"),
        name.alias("sensor"),
    ).where(F.col("sensor").isNotNull())


REGISTRY_ISSUES = (
    "zone_missing",
    "zone_invalid",
    "no_coordinates",
    "coordinates_out_of_range",
    "sensor_field_missing",
    "name_untrimmed",
    "url_mismatch",
)


def registry_issues(stations: DataFrame, sensors=("Humidity", "Temperature", "Pressure")) -> DataFrame:
    """(channel_id, issues): every station with at least one issue, codes in a fixed order."""
    zones = station_zones(stations)
    s = stations.join(zones.select("channel_id", "zone_valid"), "channel_id", "left")
    lowered = F.transform("field_names", lambda x: F.lower(trim_ws(x)))
    has_all = F.lit(True)
    for name in sensors:
        has_all = has_all & F.coalesce(F.array_contains(lowered, F.lit(name.lower())), F.lit(False))
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = [
        ("zone_missing", F.col("zone").isNull()),
        ("zone_invalid", F.col("zone").isNotNull() & ~F.col("zone_valid")),
        ("no_coordinates", lat.isNull() | lon.isNull()),
        (
            "coordinates_out_of_range",
            F.coalesce(~lat.between(-90.0, 90.0), F.lit(False))
            | F.coalesce(~lon.between(-180.0, 180.0), F.lit(False)),
        ),
        ("sensor_field_missing", ~has_all),
        ("name_untrimmed", F.col("name") != trim_ws(F.col("name"))),
        (
            "url_mismatch",
            ~F.coalesce(
                F.col("url").contains(
                    F.concat(F.lit("/channels/"), F.col("channel_id").cast("string"), F.lit("/"))
                ),
                F.lit(False),
            ),
        ),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code)) for code, c in checks]),
        lambda x: x.isNotNull(),
    )
    return s.select("channel_id", issues.alias("issues")).where(F.size("issues") > 0)
