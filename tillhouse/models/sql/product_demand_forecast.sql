with sold as (
    select product_id, month, sum(line_units) as units
    from sold_lines
    where month is not null and product_id in (select entity_id from catalog_product_entity)
    group by all
),
spans as (select distinct product_id, min(month) over () as first_month, max(month) over () as last_month from sold),
series as (select *, unnest(generate_series(first_month, last_month, interval 1 month))::date as month from spans),
points as (
    select product_id, last_month, date_diff('month', first_month, month) as x, coalesce(units, 0) as y
    from series
    left join sold using (product_id, month)
),
fitted as (
    select
        product_id, last_month, sum(y)::bigint as total_units, count(*) as months,
        if(count(*) = 1, avg(y), regr_intercept(y, x)) as intercept, if(count(*) = 1, 0, regr_slope(y, x)) as slope
    from points
    group by all
)
select
    product_id as source_product_id, total_units, intercept, slope,
    (last_month + interval 1 month)::date as forecast_month, greatest(intercept + slope * months, 0) as forecast_units
from fitted
