-- Every id paired with each id that it can reach.
-- uses: ranked_customer_rows
WITH RECURSIVE records AS (
    SELECT DISTINCT customer_id, nullif(lower(customer_name), '') AS name, signup_date_ts
    FROM ranked_customer_rows
    WHERE customer_id <> '' AND NOT unreadable
), links AS (
    SELECT DISTINCT one.customer_id AS origin, other.customer_id AS target
    FROM records AS one JOIN records AS other USING (name, signup_date_ts)
), reach AS (
    SELECT customer_id, customer_id AS member FROM records
    UNION
    SELECT customer_id, target FROM reach JOIN links ON member = origin
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
