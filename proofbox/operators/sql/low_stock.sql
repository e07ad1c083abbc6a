-- Ingredients at or below their reorder level, lowest stock first.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY quantity, id) AS INTEGER) AS rank, id, name, unit, quantity, reorder_level,
       CAST(reorder_level - quantity AS DECIMAL(18,4)) AS shortfall
FROM ingredients WHERE quantity <= reorder_level
