-- The compacted serving table holds exactly the stored rows.
select doc_id, event_type, event_timestamp, symbol, trade_timestamp, price, quantity, trade_time,
       market_status, market_condition, trade_direction, trade_value, is_anomaly, batch_id
from trade_index
