SELECT * FROM works_flat WHERE domain IS NOT NULL AND field IS NOT NULL AND topic IS NOT NULL
