-- Ingredient cost, cost per serving, total minutes and unit-mismatch flag per recipe.
WITH lines AS (
  SELECT ri.recipe_id, ri.quantity * COALESCE(i.cost_per_unit, 0) AS c,
         lower(trim(COALESCE(ri.unit, ''))) <> lower(trim(COALESCE(i.unit, ''))) AS mm
  FROM recipe_ingredients ri JOIN ingredients i ON i.id = ri.ingredient_id
), per AS (
  SELECT recipe_id, ROUND(SUM(c), 2) AS cost, COUNT(*) AS n, bool_or(mm) AS mm FROM lines GROUP BY 1
)
SELECT r.id AS recipe_id, r.name, CAST(COALESCE(p.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(p.cost, 0) AS DECIMAL(18,2)) AS cost,
       CAST(CASE WHEN r.servings IS NULL OR r.servings = 0 THEN 0
                 ELSE ROUND(CAST(COALESCE(p.cost, 0) AS DECIMAL(18,2)) / r.servings, 2) END AS DECIMAL(18,2)) AS cost_per_serving,
       CAST(COALESCE(r.prep_mins, 0) + COALESCE(r.bake_mins, 0) AS INTEGER) AS total_mins,
       COALESCE(p.mm, false) AS unit_mismatch
FROM recipes r LEFT JOIN per p ON p.recipe_id = r.id
