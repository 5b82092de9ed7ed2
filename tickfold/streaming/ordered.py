"""Stateful per-asset tick processing whose results are independent of arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickfold.operators.joins import Lookup
from tickfold.sinks.tables import AppendTable, RevisableTable, VersionedTable
from tickfold.streaming.runner import Job
from tickfold.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


class OrderedBatchHandler:
    """A batch handler that writes to ``sink`` as if all ticks had arrived in ``tick_seq`` order.

    ``evaluate`` computes the results for a sequence of ticks. ``extract_state`` selects the few
    ticks per ``currency`` that later results depend on; when prepended to later ticks, these must
    produce no results themselves. While an asset's ticks arrive in order, they are the only state
    read. An out-of-order tick causes its asset to be reprocessed from that point onward, using the
    full tick log.

    State is stored in tables because Spark's per-key state store would send all ticks of a hot
    asset through one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        tick_schema: str,
        sink: RevisableTable,
        evaluate: Transform,
        extract_state: Transform,
    ):
        self._log = AppendTable(
            spark, job.path("ticks"), tick_schema, unique_by="tick_seq"
        )
        self._state = VersionedTable(spark, job.path("last_ticks"), tick_schema)
        self._verdicts = sink
        self._judge = evaluate
        self._remember = extract_state

    def __call__(self, batch: DataFrame, token: str) -> None:
        # State is committed last, so a replayed batch starts from the same state.
        if self._state.holds(token):
            return
        self._log.append(batch, token)
        new_ticks = self._log.read(token)
        ticks = self._state.read().unionByName(new_ticks)
        late_assets = self._overtaken(new_ticks)
        if late_assets is None:
            self._verdicts.append(self._judge(ticks), token)
        else:
            history = late_assets.join(self._log.read())
            is_affected = expr("tick_seq >= since")
            to_reprocess = materialize(history.filter(is_affected).drop("since"))
            replay_input = self._remember(
                history.filter(~is_affected).drop("since")
            ).unionByName(to_reprocess)
            results = self._judge(
                materialize(
                    late_assets.join(ticks, "left_anti").unionByName(replay_input)
                )
            )
            self._verdicts.revise(
                materialize(results), token, judged_again=to_reprocess
            )
        self._state.replace(self._remember(ticks), token)

    def _overtaken(self, new_ticks: DataFrame) -> Lookup | None:
        """Find any assets with out-of-order ticks, with the earliest ``tick_seq`` as ``since``."""
        if not self._state.tokens():
            return None
        min_new_seq = new_ticks.groupBy("currency").agg(
            F.min("tick_seq").alias("since")
        )
        max_state_seq = (
            self._state.read()
            .groupBy("currency")
            .agg(F.max("tick_seq").alias("reached"))
        )
        assets = materialize(
            min_new_seq.join(max_state_seq, "currency").filter("since < reached")
        )
        return (
            None if assets.isEmpty() else Lookup(assets.drop("reached"), ["currency"])
        )
