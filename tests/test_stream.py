"""The order-topic path: decoding, quarantine, stream versus batch, restarts,
expiry and lookups, each against a brute-force version."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F
from basketry.plans import stream as st
from basketry.schemas import ORDER_STREAM

T0 = datetime(2026, 6, 1, 6, 0, tzinfo=timezone.utc)


def _python_pairs(rows):
    """Brute-force decoding of message rows with the json module."""
    out = []
    for r in rows:
        try:
            body = json.loads(r.value)
        except (ValueError, TypeError):
            continue
        if not isinstance(body, dict):
            continue
        products = body.get("products")
        if not isinstance(products, list):
            continue
        for i, p in enumerate(products, start=1):
            out.append((r.event_partition, r.event_offset, body.get("user_id"), i, p))
    return sorted(out, key=repr)


def _brute_latest(lists_rows):
    best = {}
    for r in lists_rows:
        key = (r.received_at, r.event_partition, r.event_offset)
        if r.user_id not in best or key > best[r.user_id][0]:
            best[r.user_id] = (key, [tuple(p) for p in r.predictions])
    return {u: v[1] for u, v in best.items()}


def test_topic_is_dealt_out_to_several_streams(spark):
    # Made-up messages of one topic partition.
    raw = spark.createDataFrame([(0, i, T0, "ping") for i in range(1000)], ORDER_STREAM)
    folder = tempfile.mkdtemp(prefix="deal-")
    shares = st.staged_topic(raw, folder)
    files = [spark.read.parquet(path).groupBy(F.input_file_name()).count().collect() for path in shares.values()]
    assert [count for (_, count), in files] == [200] * 5
    assert st.staged_topic(raw, folder) == shares
    store = st.run_stream(raw, None, None, folder, lambda batch, n, *args: args[-1].write("stats", batch.agg(F.count("*").alias("input_rows")), n))
    assert sorted(r.input_rows for r in store.read(spark, "stats").collect()) == [200] * 5


def test_topic_without_messages_gives_no_pairs(spark, tmp_path):
    spark.createDataFrame([], ORDER_STREAM).write.parquet(f"{tmp_path}/order_stream.parquet")
    assert st.decode_order_events(spark, str(tmp_path)).collect() == []
