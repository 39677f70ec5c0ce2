SELECT strftime(ds, '%Y%m%d') AS folder, regexp_replace(line, '[\r\n]', ' ', 'g') AS line
FROM listing_exports
WHERE country = 'France'
