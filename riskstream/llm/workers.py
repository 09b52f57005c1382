"""Run functions of this package in Spark's Python workers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

import riskstream


def with_package(rows: DataFrame) -> DataFrame:
    """The same rows; Python workers started for them look for this package where the driver has it.

    Executors that do not share that folder need the package installed or sent with ``--py-files``.
    """
    environment = rows.sparkSession.sparkContext.environment
    folder = os.path.dirname(os.path.dirname(os.path.abspath(riskstream.__file__)))
    known = environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, folder]))
    return rows


def schema_with_id(documents: DataFrame, id_column: str, rest: str) -> StructType:
    """``id`` with the type it has in ``documents``, then the columns of ``rest`` (DDL)."""
    return StructType([StructField("id", documents.schema[id_column].dataType), *StructType.fromDDL(rest)])
