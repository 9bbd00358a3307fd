-- The fact with each line's month, amount, current customer and current product.
-- uses: fact_amounts current_customers current_products
SELECT *
FROM fact_amounts
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
