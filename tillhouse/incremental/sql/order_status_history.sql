with states as (
    select entity_id, null as change_id, status, false as absent, updated_at as since from sales_order
    union select entity_id, change_id, status, operation = 'delete', changed_at from sales_order_change
),
marked as (
    select
        *,
        not absent and (lag(absent, 1, true) over life or lag(status) over life is distinct from status) as starts,
        row_number() over life as step,
        lead(since) over life as next_since,
        lead(entity_id) over life is null as is_last
    from states
    window life as (partition by entity_id order by change_id nulls first)
),
runs as (select *, sum(starts::int) over (partition by entity_id order by step) as run from marked)
select
    entity_id as source_order_id, run::int as version_number, status as order_status,
    first(since order by step) as valid_from, last(next_since order by step) as valid_to, bool_or(is_last) as is_current
from runs
where not absent
group by all
