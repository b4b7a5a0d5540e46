-- One clean row per transfer event_id with kind deposit or withdrawal and a positive amount (DuckDB dialect).
SELECT event_id, event_time, user_id, k AS kind, asset, amount, origin
FROM (
    SELECT *, CASE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) WHEN 'withdraw' THEN 'withdrawal'
              ELSE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) END AS k
    FROM transfers QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
WHERE k IN ('deposit', 'withdrawal') AND amount > 0
