-- The typed orders table: accepted messages of both topics, no dedupe (DuckDB dialect).
SELECT orderId, userId, symbol, engineAction, engineSide, engineType, engineStop, enginePrice, engineAmount,
       engineFunds, engineStopPrice, fee, feeAssetId, quoteAssetId, leverage, marginAmount, "timestamp"
FROM {orders_decoded}
