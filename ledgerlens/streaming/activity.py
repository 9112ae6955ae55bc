"""What each destination received lately, kept live on the message stream.

The state of a destination is a table with one row for each hour in which it
received anything: number and sum of the messages.  It grows with the hours, not
with the messages, and never expires, because a message may arrive late and
still counts for those that arrive after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.sources.messages import decode_messages

_OUT = "msg_seq long, nameDest string, step int, amount double, txn_count_24 long, amount_sum_24 double"
_STATE = "steps array<int>, counts array<long>, sums array<double>"


def recent_activity(messages: DataFrame, steps: int = 24) -> DataFrame:
    """Each valid message with its destination's count, sum and mean amount over the previous ``steps`` hours.

    ``messages`` is a raw message stream.  Only messages with a smaller
    ``msg_seq`` count; the sum of none is 0 and their mean null.
    """

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {step: (n, total) for step, n, total in zip(*state.get, strict=True)} if state.exists else {}
        rows = pd.concat(list(batches), ignore_index=True).sort_values("msg_seq", kind="stable")
        counts, sums = [], []
        for step, amount in zip(rows["step"].tolist(), rows["amount"].tolist(), strict=True):
            window = [known[s] for s in range(step - steps, step) if s in known]
            counts.append(sum(n for n, _ in window))
            sums.append(float(sum(total for _, total in window)))
            n, total = known.get(step, (0, 0.0))
            known[step] = n + 1, total + amount
        state.update(([*known], [n for n, _ in known.values()], [total for _, total in known.values()]))
        yield rows.assign(txn_count_24=counts, amount_sum_24=sums)[["msg_seq", "nameDest", "step", "amount", "txn_count_24", "amount_sum_24"]]

    valid = decode_messages(messages).where("is_valid").select("msg_seq", "nameDest", "step", "amount")
    followed = valid.groupBy("nameDest").applyInPandasWithState(
        follow, _OUT, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    mean = F.try_divide("amount_sum_24", "txn_count_24")
    return followed.withColumn("amount_mean_24", mean).withColumn("amount_deviation", F.col("amount") - F.col("amount_mean_24"))
