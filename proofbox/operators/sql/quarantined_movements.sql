-- Stock movement events whose details cannot be used, with the reason.
WITH e AS (
  SELECT DISTINCT ON (id) * FROM activity_logs WHERE action_type IN ('ingredient_deduct', 'inventory_adjust')
), v AS (
  SELECT *, CASE WHEN action_type = 'ingredient_deduct' THEN 'amount' ELSE 'delta' END AS dk FROM e
), r AS (
  SELECT id AS event_id, action_type, details, created_at,
         CASE WHEN details IS NULL THEN 'null_details'
              WHEN NOT json_valid(details) THEN 'invalid_json'
              WHEN json_type(details -> 'ingredient_id') NOT IN ('UBIGINT', 'BIGINT') OR json_type(details -> 'ingredient_id') IS NULL THEN 'bad_ingredient_id'
              WHEN json_type(json_extract(details, '$.' || dk)) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR json_type(json_extract(details, '$.' || dk)) IS NULL THEN 'bad_delta'
         END AS reason
  FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
