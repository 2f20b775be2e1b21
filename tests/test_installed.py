"""Tests that a script can use the format without importing queuecast when it and the service SDK are installed."""

import json
import os
import subprocess
import sys
from pathlib import Path

import queuecast

# Fake boto3 module whose clients append each request to a per-process file.
FAKE_SDK_SOURCE = """
import json, os

class Session:
    def __init__(self, profile_name):
        pass

    def client(self, service, region_name, endpoint_url, config):
        self.region = region_name
        return self

    def get_queue_url(self, QueueName):
        return {"QueueUrl": f"{self.region}/{QueueName}"}

    def send_message_batch(self, QueueUrl, Entries):
        with open(os.path.join(os.path.dirname(__file__), f"{os.getpid()}.requests"), "a") as file:
            print(json.dumps([QueueUrl, [entry["MessageBody"] for entry in Entries]]), file=file)
        return {"Successful": Entries}

    def close(self):
        pass
"""
SCRIPT = """
import sys
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local").config("spark.ui.enabled", "false").getOrCreate()
writer = spark.read.text(sys.argv[1]).write.format("sqs").mode("append")
writer.option("queueName", "first").option("region", "us-east-2").option("batchSize", "3").save()

import queuecast

queuecast.publish(spark.sql("SELECT 'registered too' AS value"), queuecast.QueueOptions("second"))
"""


def test_spark_auto_discovers_data_source(tmp_path):
    (tmp_path / "boto3.py").write_text(FAKE_SDK_SOURCE)
    (tmp_path / "botocore").mkdir()
    (tmp_path / "botocore" / "config.py").write_text("Config = dict")
    (tmp_path / "lines.txt").write_text("a\nb\nc\nd\n")
    python_path = os.pathsep.join(
        map(str, [tmp_path, Path(queuecast.__file__).parent.parent])
    )
    command = [sys.executable, "-c", SCRIPT, str(tmp_path / "lines.txt")]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": python_path},
        check=True,
        timeout=300,
    )
    requests = [
        json.loads(line)
        for path in tmp_path.glob("*.requests")
        for line in path.read_text().splitlines()
    ]
    assert sorted(requests) == [
        ["us-east-1/second", ["registered too"]],
        ["us-east-2/first", ["a", "b", "c"]],
        ["us-east-2/first", ["d"]],
    ]
