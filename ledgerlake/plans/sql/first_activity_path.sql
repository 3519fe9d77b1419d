-- The first three transactions of each sender that has as many, as four lists.
WITH ranked AS (
    SELECT *, substr(hex(data), 1, 8) AS sel,
           row_number() OVER (PARTITION BY blockchain, from_address ORDER BY block_number, tx_index) AS rn
    FROM txs
)
SELECT blockchain, from_address AS address, list(to_address ORDER BY rn) AS first_to_addresses_path,
       list(from_hex(sel) ORDER BY rn) AS first_functions_path,
       list(CASE WHEN octet_length(data) = 0 AND gas_used = 21000 AND value > 0 THEN 'NAT_transfer'
                 ELSE '0x' || lower(sel) END ORDER BY rn) AS first_functions_name_path,
       list(block_time ORDER BY rn) AS first_block_time_path
FROM ranked WHERE rn <= 3 GROUP BY blockchain, from_address HAVING count(*) = 3
