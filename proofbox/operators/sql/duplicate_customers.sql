-- Customers sharing an email once surrounding white space and case are ignored.
WITH c AS (
  SELECT id, name, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM customers
), g AS (
  SELECT email_norm, COUNT(*) AS copies, MIN(id) AS first_id, list(id ORDER BY id) AS ids,
         list(DISTINCT name ORDER BY name) AS names
  FROM c WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT email_norm, CAST(copies AS BIGINT) AS copies, first_id, ids[2:] AS other_ids, names FROM g
