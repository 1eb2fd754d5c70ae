with calendar as (
    select unnest(generate_series(min(created_at)::date, max(created_at)::date, interval 1 day))::date as order_date
    from valid_orders
),
days as (
    select order_date, count(entity_id) as order_count, coalesce(sum(subtotal), 0) as revenue
    from calendar
    left join valid_orders on created_at::date = order_date
    group by all
)
select
    *,
    sum(revenue) over (order by order_date rows 6 preceding) as revenue_7_days,
    sum(revenue) over (order by order_date rows 27 preceding) as revenue_28_days,
    sum(revenue) over (partition by year(order_date) order by order_date) as revenue_year_to_date
from days
