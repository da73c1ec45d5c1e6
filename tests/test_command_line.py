"""A grid built by one process answers boxes in another."""

import subprocess
import sys

import pytest

from topicgrid.__main__ import parse


def _run(*arguments):
    subprocess.run([sys.executable, "-m", "topicgrid", *arguments, "--master", "local[2]"], check=True, timeout=300)


def test_build_then_ask(spark, sf0001, scratch):
    from topicgrid.plans import jobs
    _run("build-grid", f"{sf0001}/points.parquet", f"{scratch}/store", "9", "36", "17", "48", "1")
    _run("ask", f"{scratch}/store", "10", "45", "12", "47", "--out", f"{scratch}/answer")
    assert spark.read.parquet(f"{scratch}/answer").collect() == jobs.compute_area(spark, sf0001).collect()


@pytest.mark.parametrize("bound", ["inf", "nan", "east"])
def test_bounds_must_be_numbers(bound):
    with pytest.raises(SystemExit):
        parse(["ask", "store", "-1.5", "0", bound, "2"])
