-- Every ingredient with supplier name and OUT / LOW / OK state, by name then id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY i.name, i.id) AS INTEGER) AS rank, i.id, i.name, i.unit, i.quantity,
       i.reorder_level, s.name AS supplier_name,
       CASE WHEN i.quantity <= 0 THEN 'OUT' WHEN i.quantity <= i.reorder_level THEN 'LOW' ELSE 'OK' END AS state
FROM ingredients i LEFT JOIN suppliers s ON s.id = i.supplier_id
