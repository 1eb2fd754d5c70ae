with placed as (
    select customer_id, month, subtotal, min(month) over (partition by customer_id) as cohort_month
    from valid_orders
    where month is not null and customer_id in (select entity_id from customer_entity)
),
cohorts as (select cohort_month, count(distinct customer_id) as cohort_size from placed group by all)
select
    cohort_month, date_diff('month', cohort_month, month)::int as months_later, cohort_size,
    count(distinct customer_id) as active_customers, active_customers / cohort_size as retention,
    sum(subtotal) as revenue
from placed
join cohorts using (cohort_month)
group by 1, 2, 3
