"""Tables of small records, such as audit rows, fitted parameters and data quality metrics."""

import json
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickfold.folder import Folder
from tickfold.sinks.tables import new_write_token

_PREFIX = "record-"


class RecordLog:
    """A JSON Lines table. Appending runs no Spark job, so it works even if executors are down."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def add(self, record: Mapping[str, Any]) -> None:
        """Append one record with a ``recorded_at`` timestamp."""
        now = datetime.now(timezone.utc)
        line = json.dumps({**record, "recorded_at": now.isoformat()})
        with self._folder.staged(
            f"{_PREFIX}{now:%Y%m%dT%H%M%S%f}-{new_write_token()}.json"
        ) as staging_file:
            self._folder.write_text(staging_file, line + "\n")

    def last(self) -> dict[str, Any] | None:
        """Return the latest record without ``recorded_at``, or None if the log is empty."""
        names = self._folder.names(_PREFIX)
        if not names:
            return None
        record = json.loads(self._folder.read_text(names[-1]))
        del record["recorded_at"]
        return record

    def read(self, schema: str) -> DataFrame:
        """Read all records with the columns of ``schema`` plus ``recorded_at``."""
        self._folder.create()
        return self._spark.read.schema(f"{schema}, recorded_at timestamp").json(
            self._folder.path
        )
