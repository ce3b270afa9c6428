"""Changes of tables that may be stopped at any point and started again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.sources.lake import Lake

Result = TypeVar("Result")
_SCHEMA = "label string, step string, logged_at timestamp"


class TwoSteps:
    """First everything new is written beside the tables, then it is put in their place.

    The first step reads the tables, so it must not run again once the second has
    begun to change them; the second may be repeated. A log in the lake tells where
    the last run stopped. What the first step wrote is replaced by the next run."""

    def __init__(self, spark: SparkSession, lake: Lake, name: str):
        self._spark = spark
        self._log = lake.path("state", name)
        #: Where the first step puts what it writes.
        self.folder = lake.path("staging", name)
        spark.createDataFrame([], _SCHEMA).write.mode("append").parquet(self._log)

    def _note(self, label: str, step: str) -> None:
        row = [(label, step, dt.datetime.now(dt.timezone.utc))]
        self._spark.createDataFrame(row, _SCHEMA).coalesce(1).write.mode("append").parquet(self._log)

    def _stopped(self) -> str | None:
        """Label of the last run if it was stopped after its first step."""
        last = self._spark.read.schema(_SCHEMA).parquet(self._log).agg(
            F.max_by(F.struct("label", "step"), "logged_at")).first()[0]
        return last.label if last and last.step == "prepared" else None

    def finish(self, publish: Callable[[], Result]) -> None:
        """Do the second step of the last run, if it was stopped before its end."""
        label = self._stopped()
        if label is not None:
            self.run(label, lambda: None, publish)

    def run(self, label: str, prepare: Callable[[], None], publish: Callable[[], Result]) -> Result:
        stopped = self._stopped()
        if stopped not in (None, label):
            raise RuntimeError(f"{stopped!r} was stopped half-way; run it again before {label!r}")
        if stopped is None:
            prepare()
            self._note(label, "prepared")
        result = publish()
        self._note(label, "published")
        return result
