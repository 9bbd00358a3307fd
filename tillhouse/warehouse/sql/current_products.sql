-- uses: snapshot_products
SELECT product_id, product_name, category FROM snapshot_products WHERE valid_to IS NULL
