-- uses: snapshot_customers
SELECT date_trunc('month', later.valid_from)::DATE AS change_month,
    earlier.customer_segment AS from_segment, later.customer_segment AS to_segment,
    count(*) AS move_count, count(DISTINCT customer_id) AS customer_count
FROM snapshot_customers AS earlier JOIN snapshot_customers AS later USING (customer_id)
WHERE earlier.valid_to = later.valid_from AND from_segment IS DISTINCT FROM to_segment
GROUP BY ALL
