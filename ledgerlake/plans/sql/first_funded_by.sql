-- Per address, the sender of its first native transfer in (block, tx index, call path) order.
WITH n AS (
    SELECT tr.blockchain, coalesce(tr.to_address, tr.address) AS address, tr.from_address, tx.from_address AS tx_from,
           tr.block_time, tr.block_number, tr.tx_hash, tx.tx_index,
           CASE WHEN tr.trace_address = '' THEN []::INTEGER[]
                ELSE list_transform(string_split(tr.trace_address, ','), lambda x: CAST(x AS INTEGER)) END AS path
    FROM traces tr
    JOIN txs tx ON tx.blockchain = tr.blockchain AND tx.block_number = tr.block_number AND tx.hash = tr.tx_hash
    WHERE tr.success AND tr.value > 0
      AND (tr.call_type IS NULL OR tr.call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))
), r AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, address ORDER BY block_number, tx_index, path) AS rn FROM n
)
SELECT blockchain, address, from_address AS first_funded_by, tx_from AS first_funding_executed_by, block_time,
       block_number, tx_hash, tx_index
FROM r WHERE rn = 1
