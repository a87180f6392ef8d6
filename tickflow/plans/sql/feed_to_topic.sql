-- Every captured feed line as a keyless record of the trades-raw topic, its UTF-8 bytes unchanged.
select 'trades-raw' as topic, cast(null as blob) as key, encode(value) as value
from feed_lines
