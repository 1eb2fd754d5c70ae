with costs as (
    select product_id, sum(line_cost) as cost_total
    from sold_lines
    where product_id in (select entity_id from catalog_product_entity)
    group by all
    having cost_total > 0
),
ranked as (
    select
        *, row_number() over dearest as cost_rank,
        sum(cost_total) over dearest as so_far, sum(cost_total) over () as total
    from costs
    window dearest as (order by cost_total desc, product_id)
)
select
    product_id as source_product_id, cost_total, cost_rank, so_far::double / total::double as cumulative_share,
    case
        when (so_far - cost_total) * 100 < total * 80 then 'A'
        when (so_far - cost_total) * 100 < total * 95 then 'B'
        else 'C'
    end as abc_class
from ranked
