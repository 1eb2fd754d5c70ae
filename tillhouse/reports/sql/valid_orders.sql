select *, date_trunc('month', created_at)::date as month
from extract_sales_order
where entity_id in (select entity_id from order_verdicts where financials_check = 'Valid')
