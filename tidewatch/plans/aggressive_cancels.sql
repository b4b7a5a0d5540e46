-- User-days with at least three order events and more than half of them cancels (DuckDB dialect).
SELECT userId, day, creates + cancels AS events, cancel_ratio
FROM {daily_user_risk_profile}
WHERE creates + cancels >= 3 AND cancel_ratio > 0.5
