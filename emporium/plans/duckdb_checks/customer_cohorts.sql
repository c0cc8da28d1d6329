-- Monthly acquisition cohorts with retention per month offset, months without purchases as zero.
-- A histogram of the offsets in which each cohort bought holds all its counts; offset 0 is its size.
SELECT cohort_month, month_offset, coalesce(bought[month_offset], 0)::BIGINT AS customers,
       bought[0]::BIGINT AS cohort_size, coalesce(bought[month_offset], 0)::DOUBLE / bought[0] AS retention_rate
FROM (
    SELECT cohort_month, bought,
           unnest(range(0, 1 + date_diff('month', cohort_month, max(latest) OVER ())))::INTEGER AS month_offset
    FROM (
        SELECT months[1] AS cohort_month, max(months[-1]) AS latest,
               histogram(date_diff('month', months[1], month)) AS bought
        FROM (SELECT months, unnest(months) AS month
              FROM (SELECT list_sort(list(DISTINCT CAST(date_trunc('month', CAST(order_purchase_timestamp AS TIMESTAMP))
                                                        AS DATE))) AS months
                    FROM raw_orders JOIN raw_customers USING (customer_id)
                    GROUP BY customer_unique_id))
        GROUP BY months[1]
    )
)
