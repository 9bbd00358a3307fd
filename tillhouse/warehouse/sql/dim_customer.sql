-- uses: snapshot_customers
SELECT md5(customer_id || '-' || valid_from) AS customer_sk,
    * REPLACE (coalesce(valid_to, TIMESTAMP '9999-12-31') AS valid_to),
    versions.valid_to IS NULL AS is_current
FROM snapshot_customers AS versions
