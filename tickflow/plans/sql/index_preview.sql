-- First ten stored rows by symbol, trade id and document id, with the total count.
select *, (select count(*) from trade_index) as total_count
from trade_index
order by symbol asc nulls first, trade_timestamp asc nulls first, doc_id asc nulls first
limit 10
