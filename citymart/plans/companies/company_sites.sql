-- The address and zip keys of every row of the company table (in_table) and of the batches.
SELECT id, created_at, in_table,
       nullif(trim(regexp_replace(upper(replace(address, 'ß', 'SS')), '[ ,\t\r\n]+', ' ', 'g'), ' '), '')
           AS address_key,
       nullif(replace(zip, ' ', ''), '') AS zip_key
FROM (SELECT id, address, zip, created_at, true AS in_table FROM companies
      UNION ALL
      SELECT id, address, zip, created_at, false FROM company_batches)
