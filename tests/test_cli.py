import os

import pytest

from riverbank.__main__ import build, parse_args
from tests.rows import SAMPLE_TRADES, envelope


def test_topic_sinks_need_a_topic(spark, scratch):
    args = parse_args(["loyalty-notifications", "--input", scratch, "--output", scratch, "--checkpoint", scratch])
    with pytest.raises(SystemExit):
        build(spark, args)


class StandIn:
    """Takes the place of a stream reader or writer and notes its options."""

    def __init__(self, frame=None):
        self.frame, self.found = frame, {}

    def option(self, name, value):
        self.found[name] = value
        return self

    def options(self, **settings):
        self.found |= settings
        return self

    def format(self, name):
        self.found["format"] = name
        return self

    outputMode = trigger = queryName = lambda self, *_, **__: self

    def load(self):
        return self.frame


TOPIC_JOBS = ["flatten-invoice-messages", "loyalty-notifications", "invoice-lines-avro", "trade-window-totals", "running-net-position", "invoice-quarantine", "trade-quarantine"]


@pytest.mark.parametrize("job", TOPIC_JOBS)
def test_every_topic_job_passes_the_client_settings(spark, scratch, monkeypatch, job):
    from pyspark.sql import SparkSession

    config = os.path.join(scratch, "client.properties")
    with open(config, "w") as file:  # a login made up for the test
        file.write("# broker login\nsecurity.protocol = SASL_SSL\n\nsasl.jaas.config=Login required user=\"a\" password=\"b=c\";\n")
    segments = os.path.join(scratch, "topic")
    envelope(spark, SAMPLE_TRADES).write.parquet(segments)
    reader, writer = StandIn(spark.readStream.schema(spark.read.parquet(segments).schema).parquet(segments)), StandIn()
    monkeypatch.setattr(SparkSession, "readStream", property(lambda _: reader))
    publishes = job in ("loyalty-notifications", "invoice-lines-avro")
    if publishes:
        monkeypatch.setattr(type(reader.frame), "writeStream", property(lambda _: writer))
    args = [job, "--input", "kafka://broker:9093/in", "--output", "kafka://broker:9093" if publishes else scratch, "--checkpoint", scratch]
    build(spark, parse_args([*args, "--topic", "out", "--passed", scratch, "--client-config", config, "--max-records", "500"]))
    settings = {"kafka.security.protocol": "SASL_SSL", "kafka.sasl.jaas.config": 'Login required user="a" password="b=c";'}
    expected = settings | {"format": "kafka", "kafka.bootstrap.servers": "broker:9093", "subscribe": "in", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    assert reader.found == expected
    if publishes:
        assert writer.found == settings | {"format": "kafka", "kafka.bootstrap.servers": "broker:9093", "topic": "out", "checkpointLocation": scratch}


def test_quarantine_jobs_need_a_passed_folder(spark, scratch):
    args = parse_args(["trade-quarantine", "--input", scratch, "--output", scratch, "--checkpoint", scratch])
    with pytest.raises(SystemExit):
        build(spark, args)
