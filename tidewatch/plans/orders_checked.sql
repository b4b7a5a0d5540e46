-- Every order message, decoded independently of Spark (DuckDB dialect), with
-- accepted = the value is one JSON object with a parseable time and a userId in
-- 0..2^63-1.  Missing numbers become 0 and missing strings ''.
SELECT
    topic, kafka_partition, kafka_offset, kafka_ts, value,
    coalesce(json_extract_string(jv, '$.orderId'), '') AS orderId,
    coalesce(TRY_CAST(json_extract_string(jv, '$.userId') AS BIGINT), 0) AS userId,
    coalesce(json_extract_string(jv, '$.symbol'), '') AS symbol,
    json_extract_string(jv, '$.engineAction') AS engineAction,
    coalesce(json_extract_string(jv, '$.engineSide'), '') AS engineSide,
    coalesce(json_extract_string(jv, '$.engineType'), '') AS engineType,
    coalesce(json_extract_string(jv, '$.engineStop'), '') AS engineStop,
    coalesce(TRY_CAST(json_extract_string(jv, '$.enginePrice') AS DOUBLE), 0) AS enginePrice,
    coalesce(TRY_CAST(json_extract_string(jv, '$.engineAmount') AS DOUBLE), 0) AS engineAmount,
    coalesce(TRY_CAST(json_extract_string(jv, '$.engineFunds') AS DOUBLE), 0) AS engineFunds,
    coalesce(TRY_CAST(json_extract_string(jv, '$.engineStopPrice') AS DOUBLE), 0) AS engineStopPrice,
    coalesce(TRY_CAST(json_extract_string(jv, '$.fee') AS DOUBLE), 0) AS fee,
    coalesce(TRY_CAST(json_extract_string(jv, '$.feeAssetId') AS BIGINT), 0) AS feeAssetId,
    coalesce(TRY_CAST(json_extract_string(jv, '$.quoteAssetId') AS BIGINT), 0) AS quoteAssetId,
    TRY_CAST(json_extract_string(jv, '$.leverage') AS BIGINT) AS leverage,
    coalesce(TRY_CAST(json_extract_string(jv, '$.marginAmount') AS DOUBLE), 0) AS marginAmount,
    ts AS "timestamp",
    coalesce(is_object AND ts IS NOT NULL
             AND (json_extract_string(jv, '$.userId') IS NULL
                  OR TRY_CAST(json_extract_string(jv, '$.userId') AS BIGINT) >= 0), false) AS accepted
FROM (
    SELECT *, date_trunc('second', CASE
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
            THEN TRY_CAST(t AS TIMESTAMPTZ)::TIMESTAMP
        WHEN regexp_full_match(t, '\d{10}') THEN to_timestamp(t::BIGINT)::TIMESTAMP
        WHEN regexp_full_match(t, '\d{13}') THEN epoch_ms(t::BIGINT)
        WHEN regexp_full_match(t, '\d{14}') THEN try_strptime(t, '%Y%m%d%H%M%S')
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M:%S')
        WHEN regexp_full_match(t, '[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT') THEN try_strptime(t, '%a, %d %b %Y %H:%M:%S GMT')
    END) AS ts
    FROM (
        SELECT *, jv IS NOT NULL AS is_object, trim(json_extract_string(jv, '$.timestamp')) AS t
        FROM (
            SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS jv
            FROM order_messages
        )
    )
)
