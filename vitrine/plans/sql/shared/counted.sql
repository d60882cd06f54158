SELECT DISTINCT * FROM purchases
WHERE uuid IS NOT NULL AND category IS NOT NULL AND (amount IS NULL OR amount >= 0)
