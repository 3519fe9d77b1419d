-- Minimal-proxy clones recognised by their exact code, with their implementation contract.
WITH c AS (SELECT * FROM traces WHERE type = 'create' AND success AND address IS NOT NULL),
clones AS (
    SELECT blockchain, address, substr(hex(code), 21, 40) AS impl_hex, block_time, from_address, block_number, tx_index,
           CASE WHEN trace_address = '' THEN []::INTEGER[]
                ELSE list_transform(string_split(trace_address, ','), lambda x: CAST(x AS INTEGER)) END AS path
    FROM c
    WHERE code IS NOT NULL AND octet_length(code) = 45
      AND lower(substr(hex(code), 1, 20)) = '363d3d373d3d3d363d73'
      AND lower(substr(hex(code), 61, 30)) = '5af43d82803e903d91602b57fd5bf3'
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, address ORDER BY block_number DESC, tx_index DESC, path DESC) AS rn
    FROM clones
)
SELECT l.blockchain, l.address AS contract_address, from_hex(l.impl_hex) AS implementation_address,
       l.block_time AS created_time, l.from_address AS creator,
       EXISTS (SELECT 1 FROM c WHERE c.blockchain = l.blockchain AND c.address = from_hex(l.impl_hex))
           AS implementation_created_in_data
FROM latest l WHERE rn = 1
