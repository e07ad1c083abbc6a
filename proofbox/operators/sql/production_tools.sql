WITH links AS (
  SELECT i.order_id, i.id AS line_id, t.id AS tool_id, t.name AS tool_name, t.category, t.location, t.notes
  FROM bake_orders o
  JOIN order_items i ON i.order_id = o.id
  JOIN shop_lists r ON r.record = 'recipe_tools' AND r.recipe_id = i.recipe_id
  JOIN shop_lists t ON t.record = 'tools' AND t.id = r.tool_id
  WHERE o.status IN ('pending', 'confirmed', 'in_production') AND t.active
)
SELECT order_id, tool_name, tool_id, category, location, notes
FROM links
QUALIFY row_number() OVER (PARTITION BY order_id, tool_name
                           ORDER BY line_id DESC, category DESC NULLS LAST, tool_id DESC) = 1
