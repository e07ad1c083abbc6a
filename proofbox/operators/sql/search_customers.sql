-- Customers whose name, email or phone contains 'lin' in any case, by name then id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS rank, id, name, email, phone
FROM customers
WHERE contains(lower(name), 'lin') OR contains(lower(email), 'lin') OR contains(lower(phone), 'lin')
