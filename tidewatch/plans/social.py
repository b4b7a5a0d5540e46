"""Social sentiment jobs: loading, buzz rollups, spikes, batching, sampling and redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import redact
from tidewatch.sources import social as s
from tidewatch.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_messages")


def ingest_social_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts of the sentiment topic, with validated labels and label codes."""
    return s.ingest_social_sentiment(_raw(spark, data_dir))


def ingest_social_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """social_buzz rows from the messages of the scoring service."""
    return s.ingest_social_buzz(read_table(spark, data_dir, "enriched_posts"))


# Token values that mean "no token": empty, and the text null.
NO_TOKEN = ("", "null")


def buzz(sentiment: DataFrame, bucket: str = "30 minutes") -> DataFrame:
    """Per token and bucket: posts, buzz by label and the buzz-weighted mean score.

    A post's weight is its buzz, or 1 when buzz is 0.  Posts without a token
    (empty, or the text ``null`` some producers send) are left out.
    """
    w = F.when(F.col("buzz") == 0, F.lit(1)).otherwise(F.col("buzz")).cast("bigint")
    lab = F.col("sentiment_label")

    def by(label: str) -> Column:
        return F.coalesce(F.sum(F.when(lab == label, w)), F.lit(0)).cast("bigint")

    return (
        sentiment.filter(F.col("token_symbol").isNotNull() & ~F.col("token_symbol").isin(*NO_TOKEN))
        .withColumn("_w", w)
        .groupBy("token_symbol", F.window("event_time", bucket).start.alias("bucket"))
        .agg(
            F.count("*").alias("posts"),
            by("NEG").alias("neg_buzz"),
            by("NEU").alias("neu_buzz"),
            by("POS").alias("pos_buzz"),
            (F.sum(F.col("sentiment_score").cast("double") * F.col("_w")) / F.sum("_w")).alias("avg_score"),
        )
    )


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """social_sentiment rows with redelivered offsets counted once.

    Messages are decoded before the deduplication shuffle, so parsing runs in
    the parallel scan stage and the shuffle carries decoded columns.
    """
    decoded = s.decode_sentiment_messages(_raw(spark, data_dir)).filter(F.col("status") == "scored")
    return decoded.dropDuplicates(["kafka_offset"]).select(*s.SENTIMENT_COLUMNS)


def sentiment_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, buzz by label and weighted mean sentiment per token and 30-minute bucket."""
    return buzz(scored_posts(spark, data_dir))


def buzz_spikes(buzz_rows: DataFrame, step: str = "30 minutes", rise: float = 2.0) -> DataFrame:
    """Buckets whose negative buzz exceeds (1 + rise) x that of the bucket exactly one
    step earlier, which must exist with positive negative buzz.

    An equi-join of each bucket with its predecessor, so no window has to hold
    a token's whole history.
    """
    cur = buzz_rows.select("token_symbol", "bucket", "neg_buzz")
    prev = buzz_rows.select(
        "token_symbol", (F.col("bucket") + F.expr(f"INTERVAL {step}")).alias("bucket"),
        F.col("neg_buzz").alias("previous_neg_buzz"),
    )
    return (
        cur.join(prev, ["token_symbol", "bucket"])
        .filter((F.col("previous_neg_buzz") > 0) & (F.col("neg_buzz") > F.lit(1.0 + rise) * F.col("previous_neg_buzz")))
        .withColumn("ratio", F.col("neg_buzz") / F.col("previous_neg_buzz"))
    )


def negative_buzz_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens whose negative buzz more than triples from one 30-minute bucket to the next."""
    return buzz_spikes(sentiment_buzz(spark, data_dir))


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and unscored posts, one row per post_id."""
    return s.posts(_raw(spark, data_dir))


def request_batches(posts: DataFrame, max_items: int = 500) -> DataFrame:
    """Bulk scoring requests: per token and minute, posts in (event_time, post_id)
    order cut into batches of at most ``max_items``.

    The window is per token and minute, so its size is bounded by one minute of
    one token's posts.
    """
    minute = F.date_trunc("minute", F.col("event_time"))
    w = Window.partitionBy("token_symbol", "minute").orderBy("event_time", "post_id")
    numbered = posts.withColumn("minute", minute).withColumn("_rn", F.row_number().over(w))
    numbered = numbered.withColumn("batch_no", (F.floor((F.col("_rn") - 1) / max_items) + 1).cast("int"))
    return (
        numbered.groupBy("token_symbol", "minute", "batch_no")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", "post_id"))).alias("_items"))
        .select(
            "token_symbol", "minute", "batch_no", F.size("_items").cast("int").alias("n_posts"),
            F.transform("_items", lambda x: x["post_id"]).alias("post_ids"),
        )
    )


def batch_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts grouped per token and minute into scoring requests of at most 500."""
    return request_batches(distinct_posts(spark, data_dir))


def top_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    """Per token and minute, the ``k`` posts with the most buzz, then the shortest text,
    then the smallest post_id.  ``row_number() <= k`` lets Spark keep only the
    top ``k`` per group before the shuffle."""
    chars = F.coalesce(F.char_length("text"), F.lit(0)).cast("int")
    w = Window.partitionBy("token_symbol", "minute").orderBy(F.col("buzz").desc(), F.col("text_chars").asc(), F.col("post_id").asc())
    return (
        posts.withColumn("minute", F.date_trunc("minute", F.col("event_time")))
        .withColumn("text_chars", chars)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("token_symbol", "minute", F.col("rank").cast("int").alias("rank"), "post_id", F.col("buzz").cast("int").alias("buzz"), "text_chars")
    )


def prioritize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most engaging, then shortest, posts per token and minute."""
    return top_posts(distinct_posts(spark, data_dir))


def hash_sample(df: DataFrame, key: str, fraction: float, salt: str = "") -> DataFrame:
    """Rows whose key hashes below ``fraction``: the same rows on every run and in any split of the input."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable tenth of posts chosen by post_id alone."""
    return hash_sample(distinct_posts(spark, data_dir), "post_id", 0.1).select("post_id", "token_symbol", "event_time")


def redacted(raw: DataFrame) -> DataFrame:
    """One row per (post_id, kafka_offset) with the masked, white-space-normalized text."""
    from tidewatch.functions.fence import fenced

    j = F.from_json(F.col("value"), "post_id string, text string, _bad string", {"columnNameOfCorruptRecord": "_bad"})
    parsed = fenced(raw.select("kafka_offset", j.alias("j"))).filter(
        F.col("j._bad").isNull() & F.col("j.post_id").isNotNull() & F.col("j.text").isNotNull()
    )
    clean, n = redact(F.col("j.text"))
    masked = fenced(parsed.select(F.col("j.post_id").alias("post_id"), "kafka_offset", clean.alias("clean_text"), n.alias("n_masked")))
    return masked.dropDuplicates(["kafka_offset"])


def redact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with e-mail addresses, IPs, phone numbers and handles masked."""
    return redacted(_raw(spark, data_dir))


def bars_beside_buzz(bars_30m: DataFrame, buzz_30m: DataFrame, quote: str = "USDT") -> DataFrame:
    """Market bars and sentiment buzz per symbol and bucket, joined only after each side
    is aggregated (a full outer join of two small rollups, never of raw facts)."""
    market = bars_30m.select("symbol", "bucket", "volume", "vwap", "trades")
    social = buzz_30m.select(
        F.concat(F.col("token_symbol"), F.lit(quote)).alias("symbol"), "bucket", "posts", "neg_buzz", "avg_score"
    )
    return market.join(social, ["symbol", "bucket"], "full").select(
        "symbol", "bucket", "volume", "vwap", "trades", "posts", "neg_buzz", "avg_score"
    )


def bars_with_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute market bars beside thirty-minute sentiment buzz per symbol."""
    from tidewatch.plans.market import bars

    return bars_beside_buzz(bars(read_table(spark, data_dir, "trades"), "30 minutes"), sentiment_buzz(spark, data_dir))
