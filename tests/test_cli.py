"""The command-line runner writes a job's result."""

import os

import pytest
from pyspark.errors import AnalysisException

from riskstream import __main__ as cli
from riskstream.plans import payments


def test_cli_writes_job_result(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "alerts")
    cli.main(["payments.fraud_alerts", base, out])
    assert spark.read.parquet(out).count() == payments.fraud_alerts(spark, base).count()
    with pytest.raises(AnalysisException):      # a result never replaces what a folder holds
        cli.main(["payments.fraud_alerts", base, out])


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.resolve("payments._private")
    with pytest.raises(SystemExit):
        cli.resolve("nowhere.fraud_alerts")
