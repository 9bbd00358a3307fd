-- uses: snapshot_products
SELECT md5(product_id || '-' || valid_from) AS product_sk,
    * REPLACE (coalesce(valid_to, TIMESTAMP '9999-12-31') AS valid_to),
    versions.valid_to IS NULL AS is_current
FROM snapshot_products AS versions
