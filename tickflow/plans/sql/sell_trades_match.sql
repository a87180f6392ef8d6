-- Stored rows whose side flag is exactly true.
select * from trade_index where market_status is not distinct from true
