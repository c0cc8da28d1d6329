-- Monthly acquisition cohorts with retention per month offset, months without purchases as zero.
-- Everyone in a cohort buys in its first month, so the count at offset 0 is the cohort's size.
WITH counted AS (
    SELECT cohort_month, CAST(MONTHS_BETWEEN(month, cohort_month) AS INT) AS month_offset, COUNT(*) AS customers
    FROM (
        SELECT month, MIN(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
        FROM (
            SELECT DISTINCT customer_unique_id, TRUNC(TO_DATE(order_purchase_timestamp), 'MM') AS month
            FROM {orders}
            WHERE customer_unique_id IS NOT NULL
        )
    )
    GROUP BY ALL
),
cohorts AS (
    SELECT cohort_month, MAP_FROM_ENTRIES(COLLECT_LIST(STRUCT(month_offset, customers))) AS by_offset,
           MAX(MAX(ADD_MONTHS(cohort_month, month_offset))) OVER () AS last_month
    FROM counted
    GROUP BY cohort_month
)
SELECT cohort_month, month_offset, COALESCE(TRY_ELEMENT_AT(by_offset, month_offset), 0) AS customers,
       by_offset[0] AS cohort_size,
       COALESCE(TRY_ELEMENT_AT(by_offset, month_offset), 0) / CAST(by_offset[0] AS DOUBLE) AS retention_rate
FROM cohorts
LATERAL VIEW EXPLODE(SEQUENCE(0, CAST(MONTHS_BETWEEN(last_month, cohort_month) AS INT))) AS month_offset
