"""The audit trail: one row per micro-batch write attempt."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.sinks.records import RecordLog

AUDIT = "batch_id bigint, n_rows bigint, status string, error string"


class AuditTrail:
    """Records each attempt's status (``empty``, ``written`` or ``failed``) and any error."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = RecordLog(spark, path)

    def write_audit(
        self, batch_id: int, n_rows: int | None, status: str, error: str | None = None
    ) -> None:
        """Record the outcome of one attempt. ``n_rows`` is null if the batch could not be read."""
        self._log.add(
            {"batch_id": batch_id, "n_rows": n_rows, "status": status, "error": error}
        )

    def read(self) -> DataFrame:
        """Return all recorded attempts."""
        return self._log.read(AUDIT)
