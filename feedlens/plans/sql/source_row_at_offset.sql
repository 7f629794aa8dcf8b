SELECT * FROM pin_source ORDER BY "index" LIMIT 1 OFFSET 0
