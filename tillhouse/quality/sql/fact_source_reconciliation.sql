select
    date_trunc('month', created_at)::date as month,
    count(*) filter (not in_fact) as order_count,
    coalesce(sum(subtotal) filter (not in_fact), 0) as source_amount,
    count(*) filter (in_fact) as fact_rows,
    coalesce(sum(subtotal) filter (in_fact), 0) as fact_amount,
    fact_amount - source_amount as overstatement
from (
    select created_at, subtotal, false as in_fact from extract_sales_order
    union all select created_at, subtotal, true from fact_orders
)
group by 1
