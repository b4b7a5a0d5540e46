-- market_ticks rows from landed ticker frames (DuckDB dialect).
WITH f AS (
    SELECT CASE WHEN json_valid(frame) THEN frame END AS j FROM ticker_frames
),
items AS (
    SELECT unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                       WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data[*]') END) AS item
    FROM f WHERE j IS NOT NULL
),
v AS (
    SELECT item, item->>'$.s' AS s, item->>'$.E' AS e, item->>'$.c' AS c, item->>'$.o' AS o, item->>'$.h' AS h, item->>'$.l' AS l,
           item->>'$.v' AS vv, item->>'$.q' AS q
    FROM items WHERE json_type(item) = 'OBJECT'
)
SELECT s AS symbol, to_timestamp(e::BIGINT // 1000) AS event_time, coalesce(c::DOUBLE, 0) AS close_price,
       coalesce(o::DOUBLE, 0) AS open_price, coalesce(h::DOUBLE, 0) AS high_price, coalesce(l::DOUBLE, 0) AS low_price,
       coalesce(vv::DOUBLE, 0) AS base_volume, coalesce(q::DOUBLE, 0) AS quote_volume, 0::BIGINT AS trade_count, item::VARCHAR AS payload
FROM v
WHERE s IS NOT NULL AND regexp_full_match(e, '\d+')
  AND coalesce(regexp_full_match(c, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), true)
  AND coalesce(regexp_full_match(o, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), true)
  AND coalesce(regexp_full_match(h, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), true)
  AND coalesce(regexp_full_match(l, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), true)
  AND coalesce(regexp_full_match(vv, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), true)
  AND coalesce(regexp_full_match(q, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), true)
