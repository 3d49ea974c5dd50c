"""Speed-layer jobs: replaying orders as events, decoding and scoring the
order topic, keeping each customer's latest predictions, and lookups.

Stream jobs stage the order topic as files (at most 200 messages each) below a
run folder of the shared work area, run checkpointed streams side by side, each
over its share of the files, until they have read everything, and return what
they wrote.  A micro-batch is far too small to keep a cluster busy, so a backlog
takes one stream several times as long.  A job that is given a
name for its run (``run``) finds its folder again and goes on where it stopped.
Against a broker the same code reads Kafka with ``read_topic_kafka``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.events import MESSAGE_KEYS, decode_messages, encode_event
from basketry.operators import clock
from basketry.plans.batch import feature_store, publish_features
from basketry.plans.pipeline import FeaturePipeline
from basketry.plans.training import reorder_model
from basketry.schemas import FEATURES
from basketry.session import work_path
from basketry.sources.tables import Sources
from basketry.sources.topic import publish_topic_files, read_topic_files, topic_shares
from basketry.sources.versions import Versions
from basketry.streaming import scoring as sc
from basketry.streaming import serving

# Instant of the snapshot of live predictions (UTC).
SNAPSHOT_AS_OF = datetime(2026, 6, 1, 12, 0, 0, tzinfo=timezone.utc)

# Streams that read a staged topic side by side.
STREAMS = 8

PAIR_COLUMNS = (
    "event_partition", "event_offset", "received_at", "order_id", "user_id", "position", "product_id",
    "order_dow", "order_hour_of_day", "timestamp_hour",
)


def run_folder(spark: SparkSession, base: str, job: str, run: str | None = None) -> str:
    """The folder of one run of a stream job below the shared work area: that of the
    named run, or a new one."""
    tag = hashlib.md5(base.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "streams", job, f"{tag}-{run or uuid.uuid4().hex[:12]}")


def staged_topic(messages: DataFrame, folder: str) -> dict[int, str]:
    """The messages as topic folders below a run folder, one for each stream; a resumed run
    finds them there."""
    topic = Versions(messages.sparkSession, f"{folder}/topic")
    if not topic.committed():
        files = topic.new_folder()
        publish_topic_files(messages, files, shares=STREAMS)
        topic.commit(files)
    return topic_shares(messages.sparkSession, topic.committed()[0], STREAMS)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Waits until all streams have ended; if one fails, the others are stopped."""
    running = []
    try:
        for query in queries:
            running.append(query)
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def published_snapshot(spark: SparkSession, version: str | None = None) -> sc.FeatureSnapshot:
    """The published feature stores, all three of one version: the newest, if none is given."""
    store = feature_store(spark)
    version = version or store.committed()[-1]
    return sc.FeatureSnapshot(*[store.read(name, version) for name in ("user_features", "product_features", "up_features")])


def computed_snapshot(spark: SparkSession, base: str) -> sc.FeatureSnapshot:
    """Publishes the features of the batch tables and returns that version of the stores."""
    return published_snapshot(spark, publish_features(FeaturePipeline.at(spark, base)))


# ---------------------------------------------------------------- replay


def order_clock(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer running day count and hour clock of every order."""
    return clock.order_clock(Sources(spark, base).orders).select("order_id", "user_id", "cumulative_days", "timestamp_hour")


ORDER_CLOCK_SQL = """
SELECT order_id, user_id,
       sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS cumulative_days,
       (cumulative_days * 24 + order_hour_of_day)::DOUBLE AS timestamp_hour
FROM shop_orders
"""


def replayed_events(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The n earliest train-order events by clock, as order events."""
    src = Sources(spark, base)
    return clock.earliest_events(clock.order_events(src.orders, src.train), n)


def replay_order_events(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The n earliest train-order events; also published as JSON messages."""
    events = replayed_events(spark, base, n)
    folder = run_folder(spark, base, "replay")
    events.select(encode_event().alias("value")).write.mode("append").text(folder)
    return events


REPLAY_ORDER_EVENTS_SQL = f"""
WITH tl AS (SELECT DISTINCT l.* FROM order_products_train l JOIN shop_orders o USING (order_id) WHERE l.product_id IS NOT NULL),
b AS (SELECT order_id, list(product_id ORDER BY add_to_cart_order ASC NULLS LAST, product_id) AS products FROM tl GROUP BY order_id),
c AS ({ORDER_CLOCK_SQL.replace("SELECT order_id, user_id,", "SELECT order_id, user_id, order_dow, order_hour_of_day,")})
SELECT order_id, user_id, products, order_dow, order_hour_of_day, timestamp_hour
FROM b JOIN c USING (order_id) ORDER BY timestamp_hour, order_id LIMIT 1000
"""


def event_users(spark: SparkSession, base: str) -> DataFrame:
    """How many customers the replayed events cover and the first ten to appear."""
    return clock.event_users(replayed_events(spark, base, 1000), 10)


EVENT_USERS_SQL = f"""
WITH e AS ({REPLAY_ORDER_EVENTS_SQL}),
f AS (SELECT user_id, min((timestamp_hour, order_id)) AS first FROM e GROUP BY user_id)
SELECT user_id, row_number() OVER (ORDER BY first)::INTEGER AS first_rank, (SELECT count(DISTINCT user_id) FROM e) AS distinct_users
FROM f ORDER BY first LIMIT 10
"""


# ---------------------------------------------------------------- decoding (batch and stream)


def stream_intake_totals(spark: SparkSession, base: str) -> DataFrame:
    """Messages, events, pairs, valid and rejected pairs, users: whole topic."""
    decoded = decode_messages(Sources(spark, base).order_stream)
    pairs = sc.event_pairs(decoded)
    valid = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    pair_counts = pairs.agg(
        F.struct(
            F.count(F.lit(1)).alias("pairs"),
            F.count(F.when(valid, 1)).alias("valid_pairs"),
            F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
        ).alias("p")
    ).scalar()
    return decoded.agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_event"), 1)).alias("events")).select(
        "messages",
        "events",
        pair_counts["pairs"].alias("pairs"),
        pair_counts["valid_pairs"].alias("valid_pairs"),
        (pair_counts["pairs"] - pair_counts["valid_pairs"]).alias("rejected_pairs"),
        pair_counts["users"].alias("users"),
    )


def start_decode_stream(spark: SparkSession, topic: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Start decoding the file-backed topic into a Parquet sink of pairs.

    The file sink and the checkpoint make the output exactly-once: a restart
    resumes after the last committed batch and never writes a pair twice.
    """
    pairs = sc.event_pairs(decode_messages(read_topic_files(spark, topic))).select(*PAIR_COLUMNS)
    return (
        pairs.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_decode_stream(spark: SparkSession, topic: str, sink: str, checkpoint: str) -> None:
    """Decode what the topic holds now, and wait for it."""
    await_all([start_decode_stream(spark, topic, sink, checkpoint)])


def decode_order_events(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Stream the topic through decoding into checkpointed Parquet sinks, one for each stream."""
    folder = run_folder(spark, base, "decode", run)
    messages = Sources(spark, base).order_stream
    shares = staged_topic(messages, folder)
    await_all(start_decode_stream(spark, files, f"{folder}/pairs/{n}", f"{folder}/checkpoint/{n}") for n, files in shares.items())
    schema = sc.event_pairs(decode_messages(messages)).select(*PAIR_COLUMNS).schema
    sinks = [spark.read.schema(schema).parquet(f"{folder}/pairs/{n}") for n in shares]
    return reduce(DataFrame.unionByName, sinks or [spark.createDataFrame([], schema)])


def valid_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Decoded (user, product) pairs of the topic with both ids present."""
    pairs = sc.event_pairs(decode_messages(Sources(spark, base).order_stream))
    return sc.split_invalid(pairs)[0]


def enrich_order_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Valid incoming pairs with their 17 features, defaults for unknowns."""
    pipe = FeaturePipeline.at(spark, base).with_materialized_pairs()
    snap = sc.FeatureSnapshot(pipe.user_features, pipe.product_table, pipe.up_features)
    enriched = sc.enrich_pairs(valid_pairs(spark, base), snap, pushdown=False)
    return enriched.select("event_partition", "event_offset", "position", "user_id", "product_id", *FEATURES)


def fixed_score_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per-event prediction lists of the whole topic, scored by order rate."""
    pipe = FeaturePipeline.at(spark, base).with_materialized_pairs()
    snap = sc.FeatureSnapshot(pipe.user_features, pipe.product_table, pipe.up_features)
    return sc.event_lists(sc.fixed_score(sc.enrich_pairs(valid_pairs(spark, base), snap, pushdown=False)))


# ---------------------------------------------------------------- scoring stream


def run_stream(messages: DataFrame, features: sc.FeatureSnapshot, scorer: sc.Scorer, folder: str, handle: Callable = sc.score_batch) -> sc.PredictionStore:
    """Run the scoring streams over the messages, from their checkpoints on, and return their store."""
    store = sc.PredictionStore(f"{folder}/batches")

    def start(stream: int, files: str) -> StreamingQuery:
        def numbered(batch: DataFrame, batch_id: int, *args) -> None:
            # All streams write to one store, so their batches take turns in its numbers.
            handle(batch, batch_id * STREAMS + stream, *args)

        topic = read_topic_files(messages.sparkSession, files)
        return sc.run_scoring(topic, features, scorer, store, f"{folder}/progress/{stream}", every=None, handle=numbered)

    await_all(start(*share) for share in staged_topic(messages, folder).items())
    return store


def run_fixed_score_stream(spark: SparkSession, base: str, until: datetime | None = None) -> sc.PredictionStore:
    """Run the scoring stream with the stand-in score over the whole topic
    (or the messages received up to ``until``) and return its store."""
    messages = Sources(spark, base).order_stream
    if until is not None:
        messages = messages.where(F.col("received_at") <= F.lit(until))
    return run_stream(messages, computed_snapshot(spark, base), sc.fixed_score, run_folder(spark, base, "score"))


def latest_predictions_fixed_score(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's latest prediction list, kept by the scoring stream."""
    store = run_fixed_score_stream(spark, base)
    return sc.live_lists(store, spark)


def quarantine_bad_events(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages and pairs with their reason, as the stream wrote them."""
    store = run_fixed_score_stream(spark, base)
    return store.read(spark, "quarantine").select(*MESSAGE_KEYS[:2], "position", "reason", "value")


def micro_batch_stats(spark: SparkSession, base: str) -> DataFrame:
    """Input rows, events, pairs and predictions of every micro-batch."""
    store = run_fixed_score_stream(spark, base)
    return store.read(spark, "stats").select("batch_id", "input_rows", "events", "pairs", "predictions", "users_written")


def predictions_by_user_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch and customer, the scored products of all their orders."""
    store = run_fixed_score_stream(spark, base)
    return store.read(spark, "by_user").select("batch_id", "user_id", "orders", "predictions")


def live_predictions_snapshot(spark: SparkSession, base: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Customers with an unexpired list at ``as_of`` and the list's age.

    The stream runs over what had arrived by ``as_of``; expired entries are
    then pruned from the store before the live view is read.
    """
    store = run_fixed_score_stream(spark, base, until=as_of)
    sc.prune_expired(store, spark, as_of)
    return sc.snapshot(sc.live_lists(store, spark), as_of)


def prediction_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Cache key and JSON value of each customer's latest list."""
    return serving.prediction_payloads(latest_predictions_fixed_score(spark, base))


def serve_prediction_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Answer every lookup request with the list live at its instant, or a miss."""
    return serving.lookup_predictions(Sources(spark, base).requests, fixed_score_lists(spark, base))


def run_model_stream(spark: SparkSession, base: str, run: str | None = None) -> sc.PredictionStore:
    """Run the scoring stream with the reorder model over the whole topic; its store."""
    features, scorer = computed_snapshot(spark, base), sc.model_scorer(reorder_model(spark, base))
    return run_stream(Sources(spark, base).order_stream, features, scorer, run_folder(spark, base, "score-model", run))


def score_order_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Score the topic with the trained reorder model; latest list per user."""
    return sc.live_lists(run_model_stream(spark, base, run), spark)


def score_stream_from_store(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Score every ordered product of the topic from the published stores alone, and log
    which stores knew its customer, product and pair.

    The log tells how much of the traffic the model scores on defaults only.
    """
    model = reorder_model(spark, base)
    publish_features(FeaturePipeline.at(spark, base))
    folder = run_folder(spark, base, "score-log", run)
    store = run_stream(Sources(spark, base).order_stream, published_snapshot(spark), sc.model_scorer(model), folder, sc.log_batch)
    return store.read(spark, "scored").drop("batch_id")


def stream_batch_equivalence(spark: SparkSession, base: str) -> DataFrame:
    """Each user's prediction list in the scoring stream's store beside the list computed
    from the whole topic at once, and whether they are equal."""
    streamed = score_order_stream(spark, base)
    enriched = sc.enrich_pairs(valid_pairs(spark, base), published_snapshot(spark), pushdown=False)
    batch = sc.latest_lists(sc.event_lists(sc.model_scorer(reorder_model(spark, base))(enriched)))
    return sc.compare_lists(streamed, batch)


def speed_layer_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Messages, valid pairs, ordering customers, lookups and their hit rate by clock hour."""
    src = Sources(spark, base)
    pairs = valid_pairs(spark, base)
    lists = sc.event_lists(pairs.withColumn("reorder_probability", F.lit(None)))
    return serving.hourly_figures(src.order_stream, pairs, serving.lookup_predictions(src.requests, lists).join(src.requests.select("request_id", "requested_at"), "request_id"))


SPEED_LAYER_HOURLY_SQL = """
WITH pairs AS (
  SELECT event_partition, event_offset, received_at, (body ->> 'user_id')::BIGINT AS user_id, unnest((body -> 'products')::BIGINT[]) AS product_id
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS body FROM order_stream) WHERE json_type(body) = 'OBJECT'),
valid AS (SELECT * FROM pairs WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
answers AS (
  SELECT r.request_id, r.requested_at, count(v.user_id) > 0 AS hit
  FROM prediction_requests r LEFT JOIN valid v
    ON v.user_id = r.user_id AND v.received_at <= r.requested_at AND r.requested_at < v.received_at + INTERVAL 1 HOUR
  GROUP BY ALL),
parts AS (
  SELECT date_trunc('hour', received_at) AS h, count(*) AS m, 0 AS p, 0 AS u, 0 AS l, 0 AS x FROM order_stream GROUP BY 1
  UNION ALL SELECT date_trunc('hour', received_at), 0, count(*), count(DISTINCT user_id), 0, 0 FROM valid GROUP BY 1
  UNION ALL SELECT date_trunc('hour', requested_at), 0, 0, 0, count(*), count(*) FILTER (hit) FROM answers GROUP BY 1)
SELECT h AS hour_start, sum(m)::BIGINT AS messages, sum(p)::BIGINT AS valid_pairs, sum(u)::BIGINT AS ordering_users,
       sum(l)::BIGINT AS lookups, sum(x)::BIGINT AS hits, sum(x) / nullif(sum(l), 0) AS hit_rate
FROM parts GROUP BY 1
"""
