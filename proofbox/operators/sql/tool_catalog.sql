SELECT row_number() OVER (ORDER BY category NULLS FIRST, name, id)::INT AS rank,
       id, name, category, quantity, unit, location
FROM shop_lists
WHERE record = 'tools' AND active AND contains(lower(name), 'pan')
