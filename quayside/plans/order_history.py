"""The states that orders went through, with the time each of them held.

The order satellites of the vault keep an order's latest status and cost. This
table keeps the earlier ones as well: a row per change, so that what the
satellites said at any time can be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.plans import orders
from quayside.plans.vault import SEQ, message_rows
from quayside.session import fresh_area
from quayside.sinks.compaction import compact, stored_rows
from quayside.sinks.files import write_batch_once

STATE = ("status", "cost", "payment")


def _arrivals() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy(SEQ)


def state_changes(states: DataFrame) -> DataFrame:
    """The messages that changed their order's state, in order of arrival.

    Of messages with the same time the last one counts. Changes of changes are
    the same rows, so loads can be reduced one by one and then together.
    """
    at, following = F.col(f"{SEQ}.timestamp"), F.lead(f"{SEQ}.timestamp").over(_arrivals())
    last = states.withColumn("_last", ~following.eqNullSafe(at)).where("_last")
    before = F.lag(F.struct(*STATE)).over(_arrivals())
    return (last.withColumn("_changed", ~before.eqNullSafe(F.struct(*STATE))).where("_changed")
            .select("order_id", *STATE, SEQ))


class OrderHistory:
    """The stored history: a batch of changes per load, folded together by :meth:`compact`.

    A period ends where the next one of its order begins, so a load closes
    periods by adding the changes after them; nothing stored is altered. An
    order's messages must be loaded in order of arrival, as a topic partition
    delivers them. A load that is repeated changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def take_in(self, stage: DataFrame, load_id: int) -> None:
        states = message_rows(stage).where(F.col("order_id").isNotNull()).select("order_id", *STATE, SEQ)
        write_batch_once(state_changes(states), self.path, load_id)

    def compact(self) -> None:
        compact(self.spark, self.path, state_changes)

    def periods(self) -> DataFrame:
        """One row per order and state period; ``valid_to`` is null for the current one."""
        started = F.col(f"{SEQ}.timestamp")
        return state_changes(stored_rows(self.spark, self.path)).select(
            "order_id", started.alias("valid_from"), F.lead(started).over(_arrivals()).alias("valid_to"), *STATE)


def order_state_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all enriched order messages, taken in as one load."""
    history = OrderHistory(spark, f"{fresh_area(spark, 'order-history')}/order_states")
    history.take_in(orders.orders_stage(orders.compute_stage(spark, tables_dir)), 0)
    return history.periods()
