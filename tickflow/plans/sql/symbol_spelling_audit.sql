-- Instruments stored under more than one spelling, with each spelling's rows and share.
with s as (
  select symbol, upper(trim(symbol, ' ')) as canonical, count(*) as n
  from trade_index where symbol is not null group by symbol),
c as (select canonical, sum(n) as total from s group by canonical having count(*) > 1)
select s.canonical, s.symbol as spelling, s.n as trade_count, s.n / c.total as share
from s join c using (canonical)
