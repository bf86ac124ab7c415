"""Persist small sets of model parameters as a single JSON document on shared storage."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wedgework.storage.folders import get_overwrite_writer


class JsonPersistenceMixin:
    """Adds `save` and `load` to a dataclass with JSON-serializable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fields to ``path`` as JSON, overwriting the directory's contents."""
        json_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        )
        get_overwrite_writer(json_df, path).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance written by `save`."""
        return cls(**json.loads(spark.read.text(path).first().value))
