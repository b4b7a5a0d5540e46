"""Scored social posts from the sentiment topic.

A message ``value`` is one JSON object: post_id, source, token_symbol,
event_time (``yyyy-MM-dd HH:mm:ss``, UTC), text, language, sentiment_score,
sentiment_label (NEG, NEU, POS) and an optional buzz weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.fence import fenced
from tidewatch.functions.text import is_one_object, strip

# Sentiment labels of the topic and their numeric codes.
LABEL_CODES = {"NEG": -1, "NEU": 0, "POS": 1}
# Labels of the enriched social_buzz table, in the same order.
BUZZ_LABELS = {"NEG": "negative", "NEU": "neutral", "POS": "positive"}
SENTIMENT_TOPIC = "social_processed"

_FIELDS = ("post_id", "source", "token_symbol", "event_time", "text", "language", "sentiment_score", "sentiment_label", "buzz")
_CORRUPT = "_corrupt_record"
_WIRE_SCHEMA = ", ".join(f"`{f}` string" for f in _FIELDS) + f", {_CORRUPT} string"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def decode_sentiment_messages(raw: DataFrame) -> DataFrame:
    """Every message decoded to typed columns, with ``is_object``, ``status`` and ``reject_reason``.

    ``status`` is ``scored`` for a valid scored post, ``unscored`` for a valid
    post that lacks only its score and label, and NULL otherwise.
    """
    j = F.from_json(F.col("value"), _WIRE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    p = raw.withColumn("_j", j)
    is_object = is_one_object(F.col("value")) & F.col(f"_j.{_CORRUPT}").isNull()
    t = F.col("_j.event_time")
    ts = F.when(t.rlike(_TIME_SHAPE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    label = F.col("_j.sentiment_label")
    score = F.col("_j.sentiment_score").try_cast("double")
    label_ok = label.isin(*LABEL_CODES)
    reason = (
        F.when(~is_object, F.lit("bad_json"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(label.isNull() & F.col("_j.sentiment_score").isNull(), F.lit("unscored"))
        .when(~label_ok | label.isNull(), F.lit("bad_label"))
        .when(score.isNull(), F.lit("bad_score"))
    )
    code = F.element_at(F.create_map(*[x for k, v in LABEL_CODES.items() for x in (F.lit(k), F.lit(v))]), label)
    keep = [c for c in raw.columns if c not in _FIELDS]
    return fenced(p.select(
        *keep,
        F.col("_j.post_id").alias("post_id"),
        F.col("_j.source").alias("source"),
        F.col("_j.token_symbol").alias("token_symbol"),
        ts.alias("event_time"),
        F.col("_j.text").alias("text"),
        F.col("_j.language").alias("language"),
        score.cast("float").alias("sentiment_score"),
        label.alias("sentiment_label"),
        F.when(label_ok, code).cast("int").alias("label_code"),
        F.coalesce(F.col("_j.buzz").try_cast("int"), F.lit(0)).alias("buzz"),
        reason.alias("reject_reason"),
    ).withColumn(
        "status",
        F.when(F.col("reject_reason").isNull(), F.lit("scored")).when(F.col("reject_reason") == "unscored", F.lit("unscored")),
    ))


SENTIMENT_COLUMNS = ["source", "token_symbol", "event_time", "text", "sentiment_score", "sentiment_label", "label_code", "buzz"]


def ingest_social_sentiment(raw: DataFrame) -> DataFrame:
    """The social_sentiment rows: scored, well-formed messages; no dedupe, no clipping."""
    return decode_sentiment_messages(raw).filter(F.col("status") == "scored").select(*SENTIMENT_COLUMNS)


def sentiment_rejects(raw: DataFrame) -> DataFrame:
    return decode_sentiment_messages(raw).filter(F.col("status").isNull() | (F.col("status") != "scored")).select(*raw.columns, "reject_reason")


def posts(raw: DataFrame) -> DataFrame:
    """Distinct posts: scored or merely unscored messages, one row per post_id
    (the copy with the smallest offset)."""
    decoded = decode_sentiment_messages(raw).filter(F.col("status").isNotNull() & F.col("post_id").isNotNull())
    first = F.min(F.struct("kafka_offset", *[c for c in decoded.columns if c not in ("kafka_offset", "post_id")]))
    return decoded.groupBy("post_id").agg(first.alias("p")).select("post_id", "p.*")


BUZZ_COLUMNS = ["event_time", "symbol", "source", "language", "text", "sentiment_score", "sentiment_label", "tokens_count", "embedding", "metadata"]
_BUZZ_SCHEMA = f"event_time string, symbol string, source string, language string, text string, sentiment_score string, sentiment_label string, tokens_count string, embedding array<float>, metadata string, {_CORRUPT} string"


def decode_enriched_posts(raw: DataFrame) -> DataFrame:
    """Messages of the scoring service as social_buzz rows, with ``reject_reason`` (NULL when accepted).

    Labels are trimmed and lower-cased and must be in the vocabulary, and scores lie in [-1, 1].  A missing token count
    is 0, a missing symbol or metadata text is empty, and so is a missing embedding.
    """
    p = raw.withColumn("_j", F.from_json("value", _BUZZ_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT}))
    is_object = is_one_object(F.col("value")) & F.col(f"_j.{_CORRUPT}").isNull()
    time = F.when(F.col("_j.event_time").rlike(r"^\d{4}-\d{2}-\d{2}T"), F.col("_j.event_time").try_cast("timestamp"))
    label, score = F.lower(strip(F.col("_j.sentiment_label"))), F.col("_j.sentiment_score").try_cast("double")
    reason = (F.when(~is_object, "bad_json").when(time.isNull(), "bad_time")
              .when(~F.coalesce(label.isin(*BUZZ_LABELS.values()), F.lit(False)), "bad_label").when(~F.coalesce(F.abs(score) <= 1, F.lit(False)), "bad_score"))
    return fenced(p.select(
        *[c for c in raw.columns if c not in BUZZ_COLUMNS], time.alias("event_time"),
        *(F.coalesce(f"_j.{c}", F.lit("")).alias(c) for c in ("symbol", "source", "language", "text")), score.cast("float").alias("sentiment_score"),
        label.alias("sentiment_label"), F.coalesce(F.col("_j.tokens_count").try_cast("long"), F.lit(0)).alias("tokens_count"),
        F.coalesce("_j.embedding", F.array().cast("array<float>")).alias("embedding"), F.coalesce("_j.metadata", F.lit("")).alias("metadata"), reason.alias("reject_reason")))


def ingest_social_buzz(raw: DataFrame) -> DataFrame:
    """The social_buzz rows: accepted messages, one row per message (no dedupe)."""
    return decode_enriched_posts(raw).where("reject_reason IS NULL").select(*BUZZ_COLUMNS)
