-- Front and back legs of sandwiches that wrap at least one victim trade.
WITH base AS ({{dex_base_trades}}),
pairs AS (
    SELECT f.blockchain, f.tx_hash AS f_hash, f.evt_index AS f_idx, k.tx_hash AS k_hash, k.evt_index AS k_idx,
           f.block_time, f.project_contract_address AS pool, f.tx_from, f.token_bought_address AS bought,
           f.token_sold_address AS sold
    FROM base f JOIN base k
      ON f.blockchain = k.blockchain AND f.block_time = k.block_time
     AND f.project_contract_address = k.project_contract_address AND f.tx_from = k.tx_from
     AND f.token_sold_address = k.token_bought_address AND f.token_bought_address = k.token_sold_address
     AND f.tx_hash <> k.tx_hash AND f.evt_index + 1 < k.evt_index
), hit AS (
    SELECT p.* FROM pairs p
    WHERE EXISTS (SELECT 1 FROM base v
                  WHERE v.blockchain = p.blockchain AND v.block_time = p.block_time
                    AND v.project_contract_address = p.pool AND v.token_bought_address = p.bought
                    AND v.token_sold_address = p.sold AND v.tx_from <> p.tx_from
                    AND v.evt_index > p.f_idx AND v.evt_index < p.k_idx)
), legs AS (
    SELECT blockchain, f_hash AS tx_hash, f_idx AS evt_index FROM hit
    UNION
    SELECT blockchain, k_hash, k_idx FROM hit
)
SELECT b.blockchain, b.block_time, b.block_number, b.tx_hash, b.evt_index, b.tx_from, b.project, b.version,
       b.project_contract_address, b.token_bought_address, b.token_sold_address,
       b.token_bought_amount_raw, b.token_sold_amount_raw
FROM base b JOIN legs l ON l.blockchain = b.blockchain AND l.tx_hash = b.tx_hash AND l.evt_index = b.evt_index
