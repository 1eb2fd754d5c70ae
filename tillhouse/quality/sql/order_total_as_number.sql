with read as (
    select *, regexp_extract(grand_total, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) as digits
    from grand_total_values
)
select
    entity_id as source_order_id, total_value,
    (digits <> '' and digits = regexp_replace(grand_total, '^[[:space:]]+|[[:space:]]+$', '', 'g')) is true
        as is_well_formed,
    try_cast(if(abs(total_value) < 0.00001, '0', digits) as decimal(20, 4))::varchar as total_text
from read
