-- Stored rows whose side flag is not exactly true, nulls included.
select * from trade_index where market_status is distinct from true
