-- Active suppliers by name with their ingredients nested; no purchase orders are recorded.
WITH ing AS (
  SELECT supplier_id,
         list(struct_pack(id := id, name := name, unit := unit, quantity := quantity, cost_per_unit := cost_per_unit)
              ORDER BY name, id) AS ingredients
  FROM ingredients GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.name, s.id) AS INTEGER) AS rank, s.id AS supplier_id, s.name,
       s.contact, s.email, s.phone, COALESCE(i.ingredients, []) AS ingredients, [] AS recent_orders
FROM suppliers s LEFT JOIN ing i ON i.supplier_id = s.id WHERE s.active
