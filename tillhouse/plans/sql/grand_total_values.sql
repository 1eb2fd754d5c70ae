select
    entity_id, grand_total,
    if(grand_total is null, null, coalesce(try_cast(
        regexp_extract(grand_total, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) as double
    ), 0) + 0) as total_value
from sales_order
