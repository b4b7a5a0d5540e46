"""Trace and metric analytics: listings, span trees, service performance, rollups and rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.attributes import add_missing, map_text
from tidewatch.functions.text import statement_shape
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.operators.series import previous_point
from tidewatch.operators.trees import resolve_roots
from tidewatch.sources import otlp, scrape
from tidewatch.sources.tables import read_table

ERROR_STATUS = "STATUS_CODE_ERROR"


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "otel_spans")


def distinct_spans(spans: DataFrame) -> DataFrame:
    """Span rows with repeats (same trace and span id) counted once."""
    return spans.dropDuplicates(["TraceId", "SpanId"])


def trace_listing(spans: DataFrame) -> DataFrame:
    """Time, service, status, duration in whole milliseconds (halves to even) and span name."""
    return spans.select(
        "Timestamp", "ServiceName", "StatusCode",
        F.bround(F.col("Duration") / F.lit(1_000_000.0), 0).cast("bigint").alias("duration_ms"),
        "SpanName", "TraceId", "SpanId",
    )


def default_trace_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard trace listing."""
    return trace_listing(_spans(spark, data_dir))


# Defaults added to resource attributes when absent.
DEFAULT_RESOURCE_ATTRIBUTES = {"host.name": "unknown-host", "deployment.environment": "dev", "cloud.region": "local"}


def fill_defaults(df: DataFrame, column: str = "ResourceAttributes", defaults: dict | None = None) -> DataFrame:
    """Add each default key that is absent; present keys keep their value, even when empty."""
    defaults = defaults or DEFAULT_RESOURCE_ATTRIBUTES
    dmap = F.create_map(*[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(column, add_missing(F.coalesce(F.col(column), F.create_map().cast("map<string,string>")), dmap))


def fill_resource_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans with default host, environment and region resource attributes filled in."""
    return fill_defaults(_spans(spark, data_dir)).select("TraceId", "SpanId", "ResourceAttributes")


def top_service_series(spans: DataFrame, top_k: int = 3, bucket: str = "1 hour") -> DataFrame:
    """Hourly requests, distinct traces and mean duration for the ``top_k`` services by span count."""
    # The top-k list holds k rows, so broadcasting it is bounded by k.
    top = (
        spans.groupBy("ServiceName").count()
        .orderBy(F.col("count").desc(), F.col("ServiceName").asc())
        .limit(top_k)
        .select("ServiceName")
    )
    return (
        spans.join(F.broadcast(top), "ServiceName", "left_semi")
        .groupBy("ServiceName", F.window("Timestamp", bucket).start.alias("bucket"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("TraceId").alias("traces"),
            (F.avg("Duration") / F.lit(1e6)).alias("avg_duration_ms"),
        )
    )


def event_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly chart series for the three busiest services."""
    return top_service_series(distinct_spans(_spans(spark, data_dir)))


def performance(spans: DataFrame) -> DataFrame:
    """Requests, errors, error rate and exact p50/p95/p99 latency (ms) per service and span name."""
    keys = ["ServiceName", "SpanName"]
    counts = spans.groupBy(*keys).agg(
        F.count("*").alias("requests"), F.count_if(F.col("StatusCode") == ERROR_STATUS).alias("errors")
    )
    ms = spans.select(*keys, (F.col("Duration") / F.lit(1e6)).alias("ms"))
    qs = exact_quantiles(ms, keys, "ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    return counts.join(qs, keys, "left").select(
        *keys, "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"), "p50_ms", "p95_ms", "p99_ms"
    )


def service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles and error rates per service and span name."""
    return performance(distinct_spans(_spans(spark, data_dir)))


def approx_latency(spans: DataFrame, accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Approximate p50/p95/p99 latency (ms) and distinct traces per service: bounded-memory sketches."""
    ms = F.col("Duration") / F.lit(1e6)
    pct = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    return spans.groupBy("ServiceName").agg(
        F.count("*").alias("requests"), pct.alias("_p"), F.approx_count_distinct("TraceId", rsd).alias("approx_traces")
    ).select(
        "ServiceName", "requests", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"), "approx_traces"
    )


def service_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles and distinct traces per service."""
    return approx_latency(distinct_spans(_spans(spark, data_dir)))


def attribute_deltas(spans: DataFrame, selected: Column, top_k: int = 20) -> DataFrame:
    """Attribute values ranked by |share among selected spans - share among the rest|."""
    flagged = spans.select(
        selected.alias("_sel"),
        F.concat(
            F.transform(F.map_entries("SpanAttributes"), lambda e: F.named_struct(F.lit("attr"), F.concat(F.lit("span."), e["key"]), F.lit("value"), e["value"])),
            F.transform(F.map_entries("ResourceAttributes"), lambda e: F.named_struct(F.lit("attr"), F.concat(F.lit("resource."), e["key"]), F.lit("value"), e["value"])),
        ).alias("_pairs"),
    )
    # Two numbers, fetched as literals.
    totals = flagged.agg(F.count_if("_sel").alias("s"), F.count_if(~F.col("_sel")).alias("r")).first()
    n_sel, n_rest = float(totals["s"] or 0), float(totals["r"] or 0)
    counts = (
        flagged.select("_sel", F.explode("_pairs").alias("p"))
        .groupBy(F.col("p.attr").alias("attr"), F.col("p.value").alias("value"))
        .agg(F.count_if("_sel").alias("_s"), F.count_if(~F.col("_sel")).alias("_r"))
    )
    shares = counts.select(
        "attr", "value",
        (F.try_divide(F.col("_s"), F.lit(n_sel)) if n_sel else F.lit(None).cast("double")).alias("sel_share"),
        (F.try_divide(F.col("_r"), F.lit(n_rest)) if n_rest else F.lit(None).cast("double")).alias("rest_share"),
    ).withColumn("delta", F.coalesce(F.col("sel_share"), F.lit(0.0)) - F.coalesce(F.col("rest_share"), F.lit(0.0)))
    top = shares.orderBy(F.abs("delta").desc(), F.col("attr").asc(), F.col("value").asc()).limit(top_k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.abs("delta").desc(), F.col("attr").asc(), F.col("value").asc())).cast("int")
    ).select("rank", "attr", "value", "sel_share", "rest_share", "delta")


def event_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty span attribute values most over- or under-represented among error spans."""
    return attribute_deltas(distinct_spans(_spans(spark, data_dir)), F.col("StatusCode") == ERROR_STATUS)


def statement_patterns(spans: DataFrame) -> DataFrame:
    """Database statements grouped by shape (literals masked) with call count and latency."""
    stmt = F.try_element_at(F.col("SpanAttributes"), F.lit("db.statement"))
    return (
        spans.filter(F.map_contains_key(F.col("SpanAttributes"), F.lit("db.statement")))
        .select(statement_shape(stmt).alias("pattern"), (F.col("Duration") / F.lit(1e6)).alias("ms"))
        .groupBy("pattern")
        .agg(F.count("*").alias("calls"), F.avg("ms").alias("avg_ms"), F.max("ms").alias("max_ms"))
    )


def query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database statement shapes with call counts and latency."""
    return statement_patterns(distinct_spans(_spans(spark, data_dir)))


# ---------------------------------------------------------------- metrics


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def distinct_points(points: DataFrame) -> DataFrame:
    """Metric points with redelivered copies (same series, time and type) counted once."""
    keyed = points.withColumn("_res", map_text(F.col("ResourceAttributes"))).withColumn("_attrs", map_text(F.col("Attributes")))
    return keyed.dropDuplicates(["MetricName", "ServiceName", "_res", "_attrs", "TimeUnix", "MetricType"]).drop("_res", "_attrs")


def _rising(bounds: Column) -> Column:
    n = F.size(bounds)
    return F.when(n <= 1, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), lambda i: F.element_at(bounds, i) > F.element_at(bounds, i - 1))
    )


def _is_valid() -> Column:
    kind = F.col("MetricType")
    rising = (F.size("BucketCounts") == F.size("ExplicitBounds") + 1) & _rising(F.col("ExplicitBounds"))
    return F.coalesce((kind.isin("gauge", "sum") & F.col("Value").isNotNull()) | ((kind == "histogram") & rising), F.lit(False))


def valid_points(points: DataFrame) -> DataFrame:
    """Gauge and sum points with a value; histograms whose counts have one more item than
    their strictly rising bounds.  Columns of the other kinds are blanked."""
    is_hist = F.col("MetricType") == "histogram"
    return points.filter(_is_valid()).select(
        "TimeUnix", "MetricName", "MetricType", "ServiceName", "ResourceAttributes", "Attributes",
        F.when(~is_hist, F.col("Value")).alias("Value"),
        F.when(is_hist, F.col("Count")).alias("Count"),
        F.when(is_hist, F.col("Sum")).alias("Sum"),
        F.when(is_hist, F.col("BucketCounts")).alias("BucketCounts"),
        F.when(is_hist, F.col("ExplicitBounds")).alias("ExplicitBounds"),
    )


def ingest_otlp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge, sum and histogram points, deduplicated and checked (``split_metrics`` gives the three tables)."""
    return valid_points(distinct_points(_points(spark, data_dir)))


def malformed_points(points: DataFrame) -> DataFrame:
    """Quarantine: the points that :func:`valid_points` leaves out."""
    return points.where(~_is_valid())


def ingest_scraped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows from the landed lines of scraped metric pages."""
    return scrape.ingest_scraped_metrics(read_table(spark, data_dir, "scrape_lines"))


def ingest_otlp_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span rows from the trace documents that the collector received."""
    return otlp.ingest_otlp_traces(read_table(spark, data_dir, "collector_inputs").where("signal = 'traces'"), "record")


def split_metrics(points: DataFrame) -> dict[str, DataFrame]:
    return {k: points.filter(F.col("MetricType") == k) for k in ("gauge", "sum", "histogram")}


def attrs_text(m: Column) -> Column:
    """Attributes as sorted ``k=v`` pairs joined by commas."""
    return F.array_join(F.transform(F.array_sort(F.map_entries(m)), lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), ",")


def gauge_hourly(points: DataFrame, bucket: str = "1 hour") -> DataFrame:
    g = distinct_points(points.filter((F.col("MetricType") == "gauge") & F.col("Value").isNotNull()))
    return (
        g.select(
            "MetricName", "ServiceName", F.try_element_at(F.col("ResourceAttributes"), F.lit("host.name")).alias("host"),
            attrs_text(F.col("Attributes")).alias("attrs"), F.window("TimeUnix", bucket).start.alias("bucket"), "TimeUnix", "Value",
        )
        .groupBy("MetricName", "ServiceName", "host", "attrs", "bucket")
        .agg(
            F.avg("Value").alias("avg_value"), F.min("Value").alias("min_value"), F.max("Value").alias("max_value"),
            F.max_by("Value", "TimeUnix").alias("last_value"), F.count("*").alias("n_points"),
        )
    )


def gauge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly average, minimum, maximum and last value per gauge series."""
    return gauge_hourly(_points(spark, data_dir))


def histogram_merge(points: DataFrame, qs: dict[str, float] | None = None) -> DataFrame:
    """Delta histograms with equal bounds merged per metric, service and day, with
    interpolated quantiles.

    Counts are exploded to one row per bucket, summed per bucket, and a
    running sum per group finds the bucket holding each quantile's rank.  A
    group's window holds one row per bucket, never one per point.
    """
    qs = qs or {"p50": 0.5, "p95": 0.95}
    h = distinct_points(points.filter(F.col("MetricType") == "histogram")).filter(
        F.size("BucketCounts") == F.size("ExplicitBounds") + 1
    )
    keys = ["MetricName", "ServiceName", "day", "bounds"]
    per_bucket = (
        h.select("MetricName", "ServiceName", F.to_date("TimeUnix").alias("day"), F.col("ExplicitBounds").alias("bounds"),
                 F.posexplode("BucketCounts").alias("i", "c"))
        .groupBy(*keys, "i").agg(F.sum("c").alias("n"))
    )
    w = Window.partitionBy(*keys).orderBy("i")
    nb = F.size("bounds")
    cum = per_bucket.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "total", F.sum("n").over(Window.partitionBy(*keys))
    )
    lower = F.when(F.col("i") == 0, F.lit(0.0)).otherwise(F.element_at("bounds", F.col("i").cast("int")))
    upper = F.when(F.col("i") < nb, F.element_at("bounds", F.col("i").cast("int") + 1))
    aggs = [F.first("total").alias("total")]
    for name, q in qs.items():
        r = F.lit(q) * F.col("total")
        prev = F.col("cum") - F.col("n")
        inside = (prev < r) & (F.col("cum") >= r) & (F.col("n") > 0)
        val = F.when(upper.isNull(), lower).otherwise(lower + (upper - lower) * (r - prev) / F.col("n"))
        aggs.append(F.min_by(F.when(inside, val), F.when(inside, F.col("i"))).alias(name))
    return cum.filter(F.col("total") > 0).groupBy(*keys).agg(*aggs).select("MetricName", "ServiceName", "day", "bounds", F.col("total").cast("bigint").alias("total"), *qs.keys())


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily merged latency histograms with interpolated median and p95."""
    return histogram_merge(_points(spark, data_dir))


def rates(points: DataFrame) -> DataFrame:
    """Increase and per-second rate of cumulative counters; a decrease is a reset."""
    sums = distinct_points(points.filter(F.col("MetricType") == "sum")).select(
        "MetricName", "ServiceName",
        F.try_element_at(F.col("ResourceAttributes"), F.lit("host.name")).alias("host"),
        F.try_element_at(F.col("Attributes"), F.lit("route")).alias("route"),
        "TimeUnix", "Value",
    )
    series = ["MetricName", "ServiceName", "host", "route"]
    with_prev = previous_point(sums, series, "TimeUnix", "Value").filter(F.col("prev_time").isNotNull())
    reset = F.col("Value") < F.col("prev_value")
    increase = F.when(reset, F.col("Value")).otherwise(F.col("Value") - F.col("prev_value"))
    secs = (F.unix_micros("TimeUnix") - F.unix_micros("prev_time")) / F.lit(1e6)
    return with_prev.select(
        *series, "TimeUnix", increase.alias("increase"), F.try_divide(increase, secs).alias("rate_per_s"), reset.alias("reset")
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series counter increases and rates, resets handled."""
    return rates(_points(spark, data_dir))


def trace_trees(spans: DataFrame) -> DataFrame:
    """Parent, depth and root of every span; spans with an empty or missing parent, or on a cycle, are roots."""
    s = spans.select("TraceId", "SpanId", "ParentSpanId")
    ids = s.select("TraceId", F.col("SpanId").alias("ParentSpanId"), F.col("SpanId").alias("_parent"))
    roots = resolve_roots(s.join(ids, ["TraceId", "ParentSpanId"], "left"), ["TraceId"], "SpanId", "_parent")
    return s.join(roots, ["TraceId", "SpanId"]).select(
        "TraceId", "SpanId", "ParentSpanId", (F.col("depth") > 0).alias("parent_exists"), "depth", F.col("root").alias("root_span_id")
    )


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent, depth and root span of every span in its trace."""
    return trace_trees(distinct_spans(_spans(spark, data_dir)))


def service_calls(spans: DataFrame) -> DataFrame:
    """Calls, errors and latency between services: a call is a span whose parent belongs to another service."""
    parents = spans.select("TraceId", F.col("SpanId").alias("ParentSpanId"), F.col("ServiceName").alias("caller"))
    keys = ["caller", "callee"]
    calls = spans.join(parents, ["TraceId", "ParentSpanId"]).where("caller != ServiceName").select(
        "caller", F.col("ServiceName").alias("callee"), (F.col("StatusCode") == ERROR_STATUS).alias("error"), (F.col("Duration") / F.lit(1e6)).alias("ms"))
    counts = calls.groupBy(*keys).agg(F.count("*").alias("calls"), F.count_if("error").alias("errors"), F.avg("ms").alias("avg_ms"))
    return counts.join(exact_quantiles(calls, keys, "ms", {"p95_ms": 0.95}).drop("n"), keys, "left").select(
        *keys, "calls", "errors", (F.col("errors") / F.col("calls")).alias("error_rate"), "avg_ms", "p95_ms")


def service_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which services call which, how often, how fast and how often in vain."""
    return service_calls(distinct_spans(_spans(spark, data_dir)))


def self_times(spans: DataFrame, children_at_once: int = 10_000) -> DataFrame:
    """``spans`` with ``self_ns``, the part of each span's time in which none of its direct children runs.

    What a span's children cover is the length of their union.  A span with very many children is cut into stretches of
    its time, each with its share of them, so no task has to order them all.
    """
    span = ["TraceId", "SpanId"]
    times = spans.select(*span, F.col("time_unix_nano").alias("from"), (F.col("time_unix_nano") + F.col("Duration")).alias("to"))
    children = spans.select("TraceId", F.col("ParentSpanId").alias("SpanId"), F.col("time_unix_nano").alias("a"), (F.col("time_unix_nano") + F.col("Duration")).alias("b"))
    numbers = children.groupBy(*span).agg(F.count("*").alias("children"))
    width = F.greatest(F.ceil((F.col("to") - F.col("from")) / F.ceil(F.col("children") / children_at_once)), F.lit(1)).cast("long")
    inside = children.join(times.join(numbers, span).withColumn("width", width), span).select(
        *span, "from", "width", F.greatest("a", "from").alias("a"), F.least("b", "to").alias("b")).where("a < b")
    pieces = inside.withColumn("piece", F.explode(F.sequence(F.expr("(a - from) div width"), F.expr("(b - 1 - from) div width")))).select(
        *span, "piece", F.greatest("a", F.col("from") + F.col("piece") * F.col("width")).alias("a"),
        F.least("b", F.col("from") + (F.col("piece") + 1) * F.col("width")).alias("b"))
    earlier = Window.partitionBy(*span, "piece").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("b") - F.greatest("a", F.coalesce(F.max("b").over(earlier), "a")), F.lit(0))
    covered = pieces.select(*span, new.alias("covered")).groupBy(*span).agg(F.sum("covered").alias("covered"))
    return spans.join(covered, span, "left").withColumn("self_ns", F.col("Duration") - F.coalesce("covered", F.lit(0))).drop("covered")


def bottlenecks(spans: DataFrame) -> DataFrame:
    """Number, total time and own time of spans per service and span name, and its share in the own time of all."""
    groups = self_times(spans).groupBy("ServiceName", "SpanName").agg(F.count("*").alias("spans"), F.sum("Duration").alias("_total"), F.sum("self_ns").alias("_self"))
    everything = groups.agg(F.sum("_self").alias("_all"))  # one row
    return groups.join(F.broadcast(everything)).select(
        "ServiceName", "SpanName", "spans", (F.col("_total") / F.lit(1e6)).alias("total_ms"), (F.col("_self") / F.lit(1e6)).alias("self_ms"),
        F.try_divide(F.col("_self").cast("double"), F.col("_all").cast("double")).alias("self_share"))


def trace_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where request time is spent: the time that spans work themselves instead of waiting for children."""
    return bottlenecks(distinct_spans(_spans(spark, data_dir)))


def errors_beside_cpu(logs_df: DataFrame, points: DataFrame, metric: str = "system.cpu.utilization", bucket: str = "1 hour") -> DataFrame:
    """Error-log counts and mean gauge value per service and bucket; each side is
    aggregated before a full outer join of the two rollups."""
    errs = logs_df.groupBy("ServiceName", F.window("Timestamp", bucket).start.alias("bucket")).agg(
        F.count_if(F.col("SeverityNumber") >= 17).alias("error_logs")
    )
    cpu = (
        distinct_points(points.filter((F.col("MetricType") == "gauge") & (F.col("MetricName") == metric)))
        .groupBy("ServiceName", F.window("TimeUnix", bucket).start.alias("bucket"))
        .agg(F.avg("Value").alias("avg_cpu"))
    )
    return errs.join(cpu, ["ServiceName", "bucket"], "full").select("ServiceName", "bucket", "error_logs", "avg_cpu")


def correlate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error-log counts beside mean CPU utilization per service."""
    from tidewatch.plans.logs import logs

    return errors_beside_cpu(logs(spark, data_dir), _points(spark, data_dir))
