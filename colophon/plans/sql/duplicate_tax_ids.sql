-- Registrations whose trimmed tax id is registered more than once.
WITH c AS (SELECT trim(tax_id) AS tax_id, customer_name, channel FROM customers),
n AS (SELECT tax_id, count(*) AS registrations FROM c GROUP BY tax_id HAVING count(*) > 1)
SELECT c.tax_id, c.customer_name, c.channel, n.registrations FROM c JOIN n USING (tax_id)
