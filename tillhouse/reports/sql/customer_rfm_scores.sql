select
    *,
    (1 + 5 * (rank() over (order by last_order_at) - 1) // count(*) over ())::int as recency_score,
    (1 + 5 * (rank() over (order by order_count) - 1) // count(*) over ())::int as frequency_score,
    (1 + 5 * (rank() over (order by revenue) - 1) // count(*) over ())::int as monetary_score
from buyer_totals
