"""Plain SQL equivalents of the merges. Each returns the result of a full load with the order changes applied."""

from tillhouse.plain_sql import build_statement


def with_order_changes_applied(query: str) -> str:
    """Wrap a query so that ``sales_order`` resolves to the orders with the change log applied."""
    return f"""
        with later as ({build_statement("orders_after_changes")})
        select * from (with sales_order as (select * from later) select * from ({query}))
    """


MERGED_ORDERS_SQL = with_order_changes_applied(build_statement("extract_sales_order"))
MERGED_ORDER_FACT_SQL = with_order_changes_applied(build_statement("fact_orders"))
MERGED_LINE_FACT_SQL = with_order_changes_applied(build_statement("fact_order_items"))
