"""Reports messages that no deployed scorer judged in time.

Messages and verdicts are read as streams and meet in a state, which holds when
each message was received and its earliest verdict. Messages are spread over
groups by a hash of their id, and a group is settled as one table. The clock
is the verdict log: once it is past a message's last minute, every verdict that
could count has been read. Messages can therefore come in late and in any
order. State expires some time after the message; the two streams, and late
messages, must not lie further apart than that.

A quiet log stops the clock. A verdict without message and prediction, as a
heartbeat, moves it on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MESSAGE_SCHEMA = "msg_id bigint, sender string, received_at timestamp"
VERDICT_SCHEMA = "msg_id bigint, scored_at timestamp, prediction double"
TIME_LIMIT_MS, KEPT_MS = 3_600_000, 60 * 86_400_000
_REPORT = "msg_id bigint, sender string, received bigint"
_STATE = "messages binary"
GROUPS = 256


def rows_landing(spark: SparkSession, folder: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """Rows of the Parquet files landing in ``folder``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", "*.parquet").parquet(folder))


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _settle(limit_ms: int, kept_ms: int) -> Callable:
    def settle(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = [p[["msg_id", "sender", "received", "judged"]] for p in parts if len(p)]
        if key[0] is None:
            return
        known = [pa.ipc.open_stream(bytes(state.get[0])).read_pandas()] if state.exists else []
        rows = pd.concat([x.assign(new=fresh, reported=x["reported"] if "reported" in x else False)
                          .astype({"received": "float64", "judged": "float64", "sender": "object"})
                          for fresh, group in ((False, known), (True, new)) for x in group])
        rows = rows.groupby("msg_id", as_index=False, sort=False).agg(
            {"sender": "first", "received": "first", "judged": "min", "reported": "max", "new": "max"})
        rows = rows[rows["received"].notna() | rows["judged"].notna()]
        clock, last = state.getCurrentWatermarkMs(), rows["received"] + limit_ms * 1000
        waiting = rows["received"].notna() & ~rows["reported"] & ~(rows["judged"] <= last)
        due = waiting & (last < clock * 1000)
        if due.any():
            yield rows.loc[due, ["msg_id", "sender", "received"]].astype({"received": "int64"})
        waiting &= ~due
        wake = np.where(waiting, np.ceil(last / 1000), rows[["received", "judged"]].max(axis=1) // 1000 + kept_ms)
        kept = waiting | rows["new"] | (wake >= clock)
        if not kept.any():
            if state.exists:
                state.remove()
            return
        # Only messages that may still be reported need their sender.
        rows = rows.assign(reported=rows["reported"] | due, sender=rows["sender"].where(waiting, None))
        state.update((_packed(rows[kept].drop(columns="new")),))
        state.setTimeoutTimestamp(max(int(wake[kept].min()), clock + 1))
    return settle


def report_unscored(messages: DataFrame, verdicts: DataFrame, table: str, checkpoint: str,
                    limit_ms: int = TIME_LIMIT_MS, kept_ms: int = KEPT_MS, available_now: bool = True):
    """Append each message without a verdict within ``limit_ms`` of receipt to ``table``, once.

    ``verdicts`` come in the order of ``scored_at``. Verdicts without a
    prediction do not count. A verdict in time is one up to the limit, however
    early.
    """
    none = lambda kind: F.lit(None).cast(kind)
    received = messages.select("msg_id", "sender", F.unix_micros("received_at").alias("received"),
                               none("bigint").alias("judged"), none("timestamp").alias("clock"))
    judged = F.when(F.col("prediction").isNotNull(), F.unix_micros("scored_at"))
    scored = verdicts.select("msg_id", none("string").alias("sender"), none("bigint").alias("received"),
                             judged.alias("judged"), F.col("scored_at").alias("clock"))
    group = F.when(F.col("msg_id").isNotNull(), F.pmod(F.hash("msg_id"), F.lit(GROUPS)))
    found = (received.union(scored).withColumn("group", group).withWatermark("clock", "0 seconds").groupBy("group")
             .applyInPandasWithState(_settle(limit_ms, kept_ms), _REPORT, _STATE, "append",
                                     GroupStateTimeout.EventTimeTimeout))
    out = found.select("msg_id", "sender", F.timestamp_micros("received").alias("received_at"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
