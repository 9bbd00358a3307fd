-- uses: snapshot_customers
SELECT customer_id, customer_name, country_code, customer_segment
FROM snapshot_customers
WHERE valid_to IS NULL
