-- Stock after each movement in event time (floored at zero) and its OUT, LOW or OK state.
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (id) * FROM activity_logs WHERE action_type IN ('ingredient_deduct', 'inventory_adjust')
), v AS (
  SELECT *, CASE WHEN action_type = 'ingredient_deduct' THEN details -> 'amount' ELSE details -> 'delta' END AS dj
  FROM e WHERE details IS NOT NULL AND json_valid(details)
), mv AS (
  SELECT id AS event_id, CAST(details ->> 'ingredient_id' AS BIGINT) AS ingredient_id,
         CASE WHEN action_type = 'ingredient_deduct' THEN 'usage' ELSE 'adjust' END AS kind,
         CAST(ROUND(CAST(CAST(dj AS VARCHAR) AS DECIMAL(24,8)), 4) AS DECIMAL(18,4)) AS delta, created_at
  FROM v
  WHERE json_type(details -> 'ingredient_id') IN ('UBIGINT', 'BIGINT') AND json_type(dj) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), m AS (
  SELECT mv.*, COALESCE(i.quantity, 0) AS opening,
         ROW_NUMBER() OVER (PARTITION BY mv.ingredient_id ORDER BY mv.created_at NULLS LAST, mv.event_id) AS seq
  FROM mv JOIN ingredients i ON i.id = mv.ingredient_id
), r AS (
  SELECT event_id, ingredient_id, seq, kind, delta, CAST(opening AS DECIMAL(18,4)) AS stock_before,
         CAST(GREATEST(0, opening + delta) AS DECIMAL(18,4)) AS stock_after
  FROM m WHERE seq = 1
  UNION ALL
  SELECT m.event_id, m.ingredient_id, m.seq, m.kind, m.delta, r.stock_after,
         CAST(GREATEST(0, r.stock_after + m.delta) AS DECIMAL(18,4))
  FROM r JOIN m ON m.ingredient_id = r.ingredient_id AND m.seq = r.seq + 1
)
SELECT r.event_id, r.ingredient_id, m.created_at, r.delta, r.stock_after,
       CASE WHEN r.stock_after <= 0 THEN 'OUT' WHEN r.stock_after <= i.reorder_level THEN 'LOW' ELSE 'OK' END AS state
FROM r JOIN m ON m.event_id = r.event_id JOIN ingredients i ON i.id = r.ingredient_id
