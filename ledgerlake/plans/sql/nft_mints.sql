-- NFT mints in successful transactions with the payment spread evenly over the items minted.
WITH m AS (
    SELECT x.*, tx.value AS payment FROM ({{nft_transfers}}) x
    JOIN txs tx ON tx.blockchain = x.blockchain AND tx.hash = x.tx_hash AND tx.success
    WHERE x.from_address = from_hex('0000000000000000000000000000000000000000')
), native AS (SELECT minute, avg(DISTINCT price) AS price FROM minute_prices
              WHERE blockchain IS NULL AND contract_address IS NULL AND symbol = 'NAT' GROUP BY minute),
k AS (
    SELECT m.*, CAST(m.payment AS DOUBLE) * CAST(m.amount AS DOUBLE)
               / sum(CAST(m.amount AS DOUBLE)) OVER (PARTITION BY m.blockchain, m.tx_hash) AS amount_raw
    FROM m
)
SELECT k.blockchain, k.tx_hash, k.evt_index, k.position, k.block_time, k.contract_address AS nft_contract_address,
       k.token_id, k.amount, k.to_address AS minter, k.amount_raw, k.amount_raw / 1e18 * n.price AS amount_usd
FROM k LEFT JOIN native n ON n.minute = date_trunc('minute', k.block_time)
