-- Victim trades inside each sandwich, with the attacker's front and back legs.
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
)
SELECT DISTINCT p.blockchain, v.tx_hash, v.evt_index, p.f_hash AS front_tx_hash, p.f_idx AS front_evt_index,
       p.k_hash AS back_tx_hash, p.k_idx AS back_evt_index, p.block_time, v.tx_from, p.tx_from AS attacker,
       p.pool AS project_contract_address
FROM pairs p JOIN base v
  ON v.blockchain = p.blockchain AND v.block_time = p.block_time AND v.project_contract_address = p.pool
 AND v.token_bought_address = p.bought AND v.token_sold_address = p.sold AND v.tx_from <> p.tx_from
 AND v.evt_index > p.f_idx AND v.evt_index < p.k_idx
