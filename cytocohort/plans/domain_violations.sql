-- Delivery rows whose response is not null and not exactly yes or no.
SELECT DISTINCT delivery_id, subject, response
FROM count_deliveries WHERE response IS NOT NULL AND response NOT IN ('yes', 'no')
