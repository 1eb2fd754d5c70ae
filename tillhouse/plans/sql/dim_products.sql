with keyed as (
    select
        row_number() over (order by source_product_id, source_parent_product_id nulls first) as product_key,
        * exclude (source_parent_product_id), source_parent_product_id
    from stg_products
)
select
    *,
    (select min(product_key) from keyed above where above.source_product_id = k.source_parent_product_id)
        as parent_product_key
from keyed k
