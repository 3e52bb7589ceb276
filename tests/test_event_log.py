"""Shuffled bytes of each layout, from the event log of a session of its own."""

import json
import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

REPORT = """
import json, sys
from pyspark.sql import SparkSession
from visitlake.plans.keyspace import visits_layout_files
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false").config("spark.eventLog.dir", sys.argv[1]).getOrCreate()
)
print(json.dumps({r.layout: r.shuffle_bytes for r in visits_layout_files(spark, sys.argv[2]).collect()}))
"""


def test_layouts_report_what_they_shuffled(small):
    log = tempfile.mkdtemp(prefix="events-")
    env = os.environ | {"PYTHONPATH": ROOT}
    run = subprocess.run([sys.executable, "-c", REPORT, f"file://{log}", small], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    shuffled = json.loads(run.stdout.splitlines()[-1])
    assert set(shuffled) == {"unsorted", "sorted", "hashed"} and min(shuffled["sorted"], shuffled["hashed"]) > 10_000
