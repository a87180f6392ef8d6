-- The twelve serving columns of the stored table.
select event_type, event_timestamp, symbol, trade_timestamp, price, quantity, trade_time,
       market_status, market_condition, trade_direction, trade_value, is_anomaly
from trade_index
