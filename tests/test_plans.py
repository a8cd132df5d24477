"""Plan shape of the processing chain and the connector option maps (the Kafka
connector itself is not on this classpath)."""

from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.sources import tables
from weatherwire.sources.topic import KafkaTopic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_parses_once_without_shuffle_or_python(spark, data_root):
    topic = spark.read.parquet(tables.table_path(f"{data_root}/sf0.001", tables.SENSOR_TOPIC))
    plan = _plan(R.readings_long(M.decode_messages(topic)))
    assert plan.count("from_json(") == 1
    assert not any(name in plan for name in ("parse_json", "json_object_keys", "get_json_object", "variant_get"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    topic = spark.read.parquet(tables.table_path(f"{data_root}/sf0.001", tables.SENSOR_TOPIC))
    plan = _plan(R.readings_long(M.decode_messages(topic)))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "value" in scan and "timestampType" not in scan


def test_kafka_option_maps():
    t = KafkaTopic("broker:9092", "dataSensor", {"kafka.security.protocol": "SSL"})
    src = t.source_options(max_offsets_per_trigger=5000)
    assert src["subscribe"] == "dataSensor" and src["startingOffsets"] == "earliest"
    assert src["failOnDataLoss"] == "false" and src["maxOffsetsPerTrigger"] == "5000"
    assert src["kafka.bootstrap.servers"] == "broker:9092" and src["kafka.security.protocol"] == "SSL"
    sink = t.sink_options()
    assert sink == {"kafka.bootstrap.servers": "broker:9092", "topic": "dataSensor", "kafka.security.protocol": "SSL"}
