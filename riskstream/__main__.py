"""Run one named job over a table folder and write its result.

    python -m riskstream payments.fraud_alerts /data/landed /data/out/fraud_alerts
    python -m riskstream streams.fraud_alert_stream /data/landed /data/out/alerts --master local[8]

The job is ``<module>.<function>`` from ``riskstream.plans``; the result is
written to a new folder as Parquet (``--format`` for others).  Spark settings come from the
environment (``spark-submit``, ``spark-defaults.conf``); the checkpoint folder
is ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from riskstream.session import build_session, removing_copies

MODULES = ["alerts", "catalog", "clickstream", "features", "payments", "scoring", "streams", "suspects"]


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}: use <module>.<job> with module in {MODULES}")
    job = getattr(importlib.import_module(f"riskstream.plans.{module}"), function, None)
    if job is None:
        raise SystemExit(f"riskstream.plans.{module} has no job {function!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskstream", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<job>, for example payments.fraud_alerts")
    parser.add_argument("table_dir", help="folder holding the landed <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result; must not exist yet")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"riskstream {args.job}")
    with removing_copies(spark):
        job(spark, args.table_dir).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
