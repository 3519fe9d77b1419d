-- One metadata row per token: newest automated value per column, curated values filling gaps.
WITH ranked AS (
    SELECT *, CASE source WHEN 'automated' THEN 0 WHEN 'curated' THEN 1 END AS src_rank
    FROM erc20_tokens
), keys AS (
    SELECT DISTINCT blockchain, contract_address FROM erc20_tokens
)
SELECT k.blockchain, k.contract_address,
    (SELECT r.symbol FROM ranked r
     WHERE r.blockchain = k.blockchain AND r.contract_address = k.contract_address
       AND r.symbol IS NOT NULL AND r.src_rank IS NOT NULL
     ORDER BY r.src_rank, r.updated_at DESC, r.symbol LIMIT 1) AS symbol,
    (SELECT r.name FROM ranked r
     WHERE r.blockchain = k.blockchain AND r.contract_address = k.contract_address
       AND r.name IS NOT NULL AND r.src_rank IS NOT NULL
     ORDER BY r.src_rank, r.updated_at DESC, r.name LIMIT 1) AS name,
    (SELECT r.decimals FROM ranked r
     WHERE r.blockchain = k.blockchain AND r.contract_address = k.contract_address
       AND r.decimals IS NOT NULL AND r.src_rank IS NOT NULL
     ORDER BY r.src_rank, r.updated_at DESC, r.decimals LIMIT 1) AS decimals
FROM keys k
