SELECT * FROM trade_index WHERE trade_timestamp IN (7, 70, 700, 7000, 70000)
