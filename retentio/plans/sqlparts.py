"""Snippets for the reference SQL statements (DuckDB dialect).

Rounded ratios are computed in whole numbers so that the reference rounds
half away from zero exactly as the Spark jobs' decimal division does.
"""


def round6(num: str, den: str, out: str = "DECIMAL(18,6)") -> str:
    """SQL for num / den rounded half away from zero to 6 decimals (NULL if den is 0).

    ``num`` and ``den`` must be whole-number expressions.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) * 1000000 + {d}) // (2 * {d})))"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) "
        f"* CAST(0.000001 AS DECIMAL(18,6)) AS {out}) END"
    )


def micros(expr: str) -> str:
    """A DECIMAL(..,6) amount as a whole number of millionths."""
    return f"CAST(({expr}) * 1000000 AS HUGEINT)"


# Staged orders over the raw table, with the on-time flag.
STAGED_ORDERS_CTE = """staged AS (
    SELECT *, CAST(order_purchase_timestamp AS DATE) AS d,
           CASE WHEN order_delivered_customer_date IS NOT NULL
                 AND order_estimated_delivery_date IS NOT NULL
                 AND order_delivered_customer_date <= order_estimated_delivery_date
                THEN 1 ELSE 0 END AS ontime_flag
    FROM features_orders
)"""
