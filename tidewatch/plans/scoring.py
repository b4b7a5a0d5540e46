"""Sentiment scoring and post embeddings with Spark ML.

The scorer is a linear regression from counts of words to the sentiment
score, trained on posts that already carry a score and label; a post's label
follows from its predicted score with the bands of the label vocabulary.
Training and scoring are distributed Spark ML stages (tokenize, hash, fit,
transform); nothing leaves the JVM.
Embeddings are L2-normalized hashed term frequencies: cheap, deterministic and
offline, and only computed for the top posts of each token and minute.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import redact, word_count
from tidewatch.plans.social import distinct_posts, top_posts
from tidewatch.session import scratch_path
from tidewatch.sources import sinks
from tidewatch.sources.social import BUZZ_LABELS
from tidewatch.sources.tables import CONTRACTS

# Score bands of the label vocabulary: NEG below -0.15, POS above 0.15, NEU in between.
NEUTRAL_BAND = 0.15
LABELS = ("NEG", "NEU", "POS")
# Words are counted in so many hash buckets, so each word of a post has a weight, and the one-pass normal-equation solver can be used.
WORD_BUCKETS = 1024
# Common words of market talk in English, Spanish and Vietnamese; their counts let a scorer learn from few posts.
GOOD_WORDS = """moon bullish bull gain gains profit win winning strong growth rally breakout green up great good love legit solid buy safe
    subida ganancia ganancias fuerte alcista bueno excelente confianza tăng lãi mạnh tốt tuyệt""".split()
BAD_WORDS = """scam rug dump hack hacked crash bearish bear loss losses weak fud red down bad hate fraud sell late delay fear
    caída estafa pérdida débil bajista malo fraude miedo giảm lỗ yếu xấu lừa sập""".split()
EMBED_DIM = 64
# Words are runs of letters and digits; cashtags, hashtags and handles keep their sign.
WORD_SPLIT = r"[^\p{L}\p{N}$#@_]+"


def _tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORD_SPLIT, toLowercase=True)


def _with_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))


def _stages() -> list:
    """Posts with ``_text`` to ``features``: words by hash bucket, and good and bad words."""
    count = lambda words: f"double(size(filter(_words, w -> array_contains(array({', '.join(map(repr, words))}), w))))"
    return [
        _tokenizer(), HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=WORD_BUCKETS),
        SQLTransformer(statement=f"SELECT *, {count(GOOD_WORDS)} AS _good, {count(BAD_WORDS)} AS _bad FROM __THIS__"),
        VectorAssembler(inputCols=["_hashed", "_good", "_bad"], outputCol="features"),
    ]


def train_scorer(labelled: DataFrame, reg: float = 0.1) -> PipelineModel:
    """Fit the scorer on posts with a NEG, NEU or POS label and a score."""
    train = _with_text(labelled.filter(F.col("sentiment_label").isin(*LABELS) & F.col("sentiment_score").isNotNull())).select(
        "_text", F.col("sentiment_score").cast("double").alias("label"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[*_stages(), lr]).fit(train)


def label_for(score) -> F.Column:
    return F.when(score < -NEUTRAL_BAND, F.lit("NEG")).when(score > NEUTRAL_BAND, F.lit("POS")).otherwise(F.lit("NEU"))


def apply_scorer(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Adds ``label`` (NEG, NEU, POS), ``score`` in [-1, 1] and ``tokens`` (white-space-separated words)."""
    scored = model.transform(_with_text(posts))
    pred = F.col("prediction")
    return scored.select(
        *posts.columns,
        label_for(pred).alias("label"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pred)).alias("score"),
        word_count(F.col("text")).alias("tokens"),
    )


def is_holdout(post_id) -> F.Column:
    """Posts whose id ends in 0 are held out of training."""
    return F.col(post_id).endswith("0")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every post with a learned score, label and token count."""
    posts = distinct_posts(spark, data_dir)
    model = train_scorer(posts.filter(~is_holdout("post_id")))
    return apply_scorer(model, posts).select("post_id", "label", "score", "tokens")


def embed(posts: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """Adds ``embedding`` (array<float>, unit length) from hashed term frequencies."""
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORD_SPLIT, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=dim),
        Normalizer(inputCol="_tf", outputCol="_unit", p=2.0),
    ]
    out = _with_text(posts)
    for stage in stages:
        out = stage.transform(out)
    return out.withColumn("embedding", vector_to_array(F.col("_unit"), "float32")).drop("_text", "_words", "_tf", "_unit")


def vector_id(post_id: str = "post_id") -> F.Column:
    return F.concat(F.lit("v-"), F.substring(F.sha2(F.col(post_id), 256), 1, 24))


def store_vectors(posts: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Append the vectors of the top ``k`` posts per token and minute to the side table at ``path``; returns ``post_id, vec_id, embedding``."""
    chosen = posts.join(top_posts(posts, k).select("post_id"), "post_id", "left_semi")
    embed(chosen).select("post_id", vector_id().alias("vec_id"), "embedding").write.mode("append").parquet(path)
    return posts.sparkSession.read.parquet(path)


def embed_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the id of its stored vector; only top posts are embedded (others get NULL)."""
    posts = distinct_posts(spark, data_dir)
    return posts.join(store_vectors(posts, scratch_path(spark, "post-vectors")), "post_id", "left").select("post_id", "token_symbol", "event_time", "vec_id", "embedding")


ENRICHED = replace(CONTRACTS["social_buzz"], name="enriched_social_posts")


def enriched_posts(posts: DataFrame, vectors: DataFrame, model: PipelineModel) -> DataFrame:
    """Posts with clean text, a score and label (their own if valid, else the model's), the number of words and the vector of top posts."""
    labels = F.create_map(*[F.lit(x) for pair in BUZZ_LABELS.items() for x in pair])
    own = F.coalesce(F.col("sentiment_label").isin(*BUZZ_LABELS) & (F.abs("sentiment_score") <= 1), F.lit(False))
    clean = redact(F.coalesce("text", F.lit("")))[0]
    scored = apply_scorer(model, posts).join(vectors.select("post_id", "embedding"), "post_id", "left")
    return scored.select(
        "post_id", "event_time", F.when(F.col("token_symbol") == "null", "").otherwise(F.coalesce("token_symbol", F.lit(""))).alias("symbol"), "source", "language",
        clean.alias("text"), F.when(own, F.col("sentiment_score")).otherwise(F.col("score")).cast("float").alias("sentiment_score"),
        labels[F.when(own, F.col("sentiment_label")).otherwise(F.col("label"))].alias("sentiment_label"), word_count(clean).alias("tokens_count"),
        F.coalesce("embedding", F.array().cast("array<float>")).alias("embedding"))


def run_social_pipeline(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Clean, score and embed all posts, append those that the table under ``path`` lacks and publish them as keyed messages."""
    posts = distinct_posts(spark, data_dir)
    model = train_scorer(posts.filter(~is_holdout("post_id")))
    rows = enriched_posts(posts, store_vectors(posts, scratch_path(spark, "post-vectors")), model)
    sinks.append_missing(spark, f"{path}/posts", rows, ["post_id"], ENRICHED, deliver=lambda new: sinks.publish_topic(new, "post_id", path=f"{path}/topic"))
    return sinks.read_stored(spark, f"{path}/posts", ENRICHED)


def enrich_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole social pipeline over all landed posts."""
    return run_social_pipeline(spark, data_dir, scratch_path(spark, "social"))
