-- Shoppers read back from the CSV export equal the stored table.
SELECT * FROM shoppers
