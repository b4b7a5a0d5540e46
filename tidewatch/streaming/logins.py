"""First-seen IPs kept as keyed state per user on a login stream.

Logins are cleaned as in the batch job (trimmed, lower-cased IP; blank IPs
skipped), buffered until the event-time watermark passes them and applied in
(event_time, event_id) order.  State per user holds the baseline login and
the IPs seen with their last sighting; an IP not seen for ``expire_after``
(default 30 days, the retention of the fact tables) is forgotten, so state
stays bounded and a long-absent IP counts as new again.  Each newly seen
(user, IP) is emitted once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatch.functions.text import strip

OUT = "user_id bigint, ip string, event_id bigint, first_seen timestamp, is_new boolean"
STATE = "seen string, pending string"
DAY_US = 86_400_000_000


def first_seen_fn(expire_after_us: int | None):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = int(key[0])
        if state.exists:
            seen_json, pending_json = state.get
            seen, pending = json.loads(seen_json), json.loads(pending_json)
        else:
            seen, pending = {"baseline": None, "ips": {}}, []
        if not state.hasTimedOut:
            for pdf in batches:
                for row in pdf.itertuples(index=False):
                    pending.append([int(pd.Timestamp(row.event_time).value // 1000), int(row.event_id), row.ip])
        watermark_us = state.getCurrentWatermarkMs() * 1000
        pending.sort()
        ready = [p for p in pending if p[0] < watermark_us]
        pending = [p for p in pending if p[0] >= watermark_us]
        out = {"user_id": [], "ip": [], "event_id": [], "first_seen": [], "is_new": []}
        for ts, event_id, ip in ready:
            ips = seen["ips"]
            if expire_after_us is not None:
                for old in [k for k, last in ips.items() if ts - last >= expire_after_us]:
                    del ips[old]
            if ip not in ips:
                is_new = seen["baseline"] is not None
                if seen["baseline"] is None:
                    seen["baseline"] = [ts, event_id]
                out["user_id"].append(user)
                out["ip"].append(ip)
                out["event_id"].append(event_id)
                out["first_seen"].append(pd.Timestamp(ts * 1000, tz="UTC"))
                out["is_new"].append(is_new)
            ips[ip] = ts
        state.update((json.dumps(seen), json.dumps(pending)))
        if pending:
            state.setTimeoutTimestamp(max(pending[0][0] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if out["ip"]:
            yield pd.DataFrame(out)

    return fn


def first_seen_stream(logins: DataFrame, watermark: str = "10 minutes", expire_after_days: int | None = 30) -> DataFrame:
    """Newly seen (user, IP) pairs from a login stream, in append mode."""
    ip = F.lower(strip(F.col("ip")))
    clean = (
        logins.withColumn("ip", ip)
        .filter(F.col("ip").isNotNull() & (F.col("ip") != ""))
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["event_id"])
        .select("user_id", "event_id", "event_time", "ip")
    )
    expire = None if expire_after_days is None else expire_after_days * DAY_US
    return clean.groupBy("user_id").applyInPandasWithState(first_seen_fn(expire), OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
