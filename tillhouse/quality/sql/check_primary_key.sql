select table_name, key_value, count(*) as row_count
from raw_keys
group by all
having key_value is null or count(*) > 1
