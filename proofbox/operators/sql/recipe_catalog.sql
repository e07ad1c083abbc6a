-- Active recipes by category, name and id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY category NULLS LAST, name, id) AS INTEGER) AS rank,
       id, name, category, servings, base_price
FROM recipes WHERE active
