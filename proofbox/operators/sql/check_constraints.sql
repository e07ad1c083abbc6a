-- Every (table, row id, rule) that breaks a schema or business rule.
WITH v AS (
  SELECT 'suppliers' AS table_name, id AS row_id, 'not_null' AS rule FROM suppliers WHERE id IS NULL OR name IS NULL
  UNION ALL SELECT 'ingredients', id, 'not_null' FROM ingredients WHERE id IS NULL OR name IS NULL
  UNION ALL SELECT 'recipes', id, 'not_null' FROM recipes WHERE id IS NULL OR name IS NULL
  UNION ALL SELECT 'recipe_ingredients', id, 'not_null' FROM recipe_ingredients
    WHERE id IS NULL OR ingredient_id IS NULL OR quantity IS NULL OR recipe_id IS NULL
  UNION ALL SELECT 'employees', id, 'not_null' FROM employees WHERE id IS NULL OR name IS NULL
  UNION ALL SELECT 'customers', id, 'not_null' FROM customers WHERE id IS NULL OR name IS NULL
  UNION ALL SELECT 'loyalty_members', id, 'not_null' FROM loyalty_members WHERE customer_id IS NULL OR id IS NULL
  UNION ALL SELECT 'bake_orders', id, 'not_null' FROM bake_orders WHERE customer_name IS NULL OR id IS NULL OR order_number IS NULL
  UNION ALL SELECT 'order_items', id, 'not_null' FROM order_items WHERE id IS NULL OR name IS NULL OR order_id IS NULL OR unit_price IS NULL
  UNION ALL SELECT 'receipts', id, 'not_null' FROM receipts WHERE amount IS NULL OR id IS NULL OR order_id IS NULL
  UNION ALL SELECT 'timesheets', id, 'not_null' FROM timesheets WHERE clock_in IS NULL OR employee_id IS NULL OR id IS NULL
  UNION ALL SELECT 'activity_logs', id, 'not_null' FROM activity_logs WHERE action_type IS NULL OR id IS NULL
  UNION ALL SELECT 'suppliers', id, 'unique' FROM suppliers WHERE id IN (SELECT id FROM suppliers GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'ingredients', id, 'unique' FROM ingredients WHERE id IN (SELECT id FROM ingredients GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'recipes', id, 'unique' FROM recipes WHERE id IN (SELECT id FROM recipes GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'recipe_ingredients', id, 'unique' FROM recipe_ingredients WHERE id IN (SELECT id FROM recipe_ingredients GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'employees', id, 'unique' FROM employees WHERE id IN (SELECT id FROM employees GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'customers', id, 'unique' FROM customers WHERE id IN (SELECT id FROM customers GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'loyalty_members', id, 'unique' FROM loyalty_members WHERE id IN (SELECT id FROM loyalty_members GROUP BY id HAVING COUNT(*) > 1)
    OR customer_id IN (SELECT customer_id FROM loyalty_members GROUP BY customer_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'bake_orders', id, 'unique' FROM bake_orders WHERE id IN (SELECT id FROM bake_orders GROUP BY id HAVING COUNT(*) > 1)
    OR order_number IN (SELECT order_number FROM bake_orders GROUP BY order_number HAVING COUNT(*) > 1)
  UNION ALL SELECT 'order_items', id, 'unique' FROM order_items WHERE id IN (SELECT id FROM order_items GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'receipts', id, 'unique' FROM receipts WHERE id IN (SELECT id FROM receipts GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'timesheets', id, 'unique' FROM timesheets WHERE id IN (SELECT id FROM timesheets GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'activity_logs', id, 'unique' FROM activity_logs WHERE id IN (SELECT id FROM activity_logs GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'ingredients', id, 'foreign_key' FROM ingredients WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM suppliers WHERE id IS NOT NULL)
  UNION ALL SELECT 'recipe_ingredients', id, 'foreign_key' FROM recipe_ingredients WHERE recipe_id IS NOT NULL AND recipe_id NOT IN (SELECT id FROM recipes WHERE id IS NOT NULL)
  UNION ALL SELECT 'recipe_ingredients', id, 'foreign_key' FROM recipe_ingredients WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT id FROM ingredients WHERE id IS NOT NULL)
  UNION ALL SELECT 'loyalty_members', id, 'foreign_key' FROM loyalty_members WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'bake_orders', id, 'foreign_key' FROM bake_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_items', id, 'foreign_key' FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM bake_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_items', id, 'foreign_key' FROM order_items WHERE recipe_id IS NOT NULL AND recipe_id NOT IN (SELECT id FROM recipes WHERE id IS NOT NULL)
  UNION ALL SELECT 'receipts', id, 'foreign_key' FROM receipts WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM bake_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'timesheets', id, 'foreign_key' FROM timesheets WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
  UNION ALL SELECT 'activity_logs', id, 'foreign_key' FROM activity_logs WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
  UNION ALL SELECT 'bake_orders', id, 'status' FROM bake_orders
    WHERE status IS NULL OR status NOT IN ('pending', 'confirmed', 'in_production', 'ready', 'delivered', 'cancelled')
  UNION ALL SELECT 'suppliers', id, 'required_name' FROM suppliers WHERE COALESCE(length(regexp_replace(name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'ingredients', id, 'required_name' FROM ingredients WHERE COALESCE(length(regexp_replace(name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'recipes', id, 'required_name' FROM recipes WHERE COALESCE(length(regexp_replace(name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'employees', id, 'required_name' FROM employees WHERE COALESCE(length(regexp_replace(name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'customers', id, 'required_name' FROM customers WHERE COALESCE(length(regexp_replace(name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'order_items', id, 'required_name' FROM order_items WHERE COALESCE(length(regexp_replace(name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'bake_orders', id, 'required_name' FROM bake_orders WHERE COALESCE(length(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')), 0) = 0
  UNION ALL SELECT 'bake_orders', id, 'pickup_date' FROM bake_orders WHERE type = 'online' AND pickup_date IS NULL
  UNION ALL SELECT 'recipe_ingredients', id, 'positive_quantity' FROM recipe_ingredients WHERE quantity <= 0
)
SELECT DISTINCT table_name, CAST(row_id AS BIGINT) AS row_id, rule FROM v
