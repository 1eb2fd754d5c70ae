select
    order_status, count(*) filter (is_current) as current_orders, count(seconds) as timed_stays,
    avg(seconds) / 3600 as average_hours, max(seconds) / 3600 as longest_hours
from (select *, (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 as seconds from order_status_history)
group by all
