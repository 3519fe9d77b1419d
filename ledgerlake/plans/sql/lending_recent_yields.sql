-- Yearly yield of each market at the pace of its last 25 periods of one rate, each weighted twice the one before.
WITH last AS (
    SELECT DISTINCT blockchain, contract_address AS project_contract_address, reserve AS token_address, evt_block_time AS t,
           liquidity_rate, variable_borrow_rate
    FROM protocol_events WHERE event_name = 'ReserveUpdated'
    QUALIFY rank() OVER (PARTITION BY blockchain, contract_address, reserve, evt_block_time ORDER BY evt_block_number DESC, evt_index DESC) = 1
), updates AS (
    SELECT blockchain, project_contract_address, token_address, 'supply' AS side, t, coalesce(CAST(liquidity_rate AS DOUBLE), 0) / 1e27 AS rate FROM last
    UNION ALL
    SELECT blockchain, project_contract_address, token_address, 'borrow', t, coalesce(CAST(variable_borrow_rate AS DOUBLE), 0) / 1e27 FROM last
), gaps AS (
    SELECT *, epoch(t - lag(t) OVER w) AS seconds, lag(rate) OVER w AS held,
           row_number() OVER w - 1 AS place
    FROM updates WINDOW w AS (PARTITION BY blockchain, project_contract_address, token_address, side ORDER BY t)
), periods AS (
    SELECT *, ln(1 + held * seconds / 31536000) AS growth FROM gaps WHERE place > 0
)
SELECT a.blockchain, a.project_contract_address, a.token_address, a.side, a.t AS block_time, CAST(count(*) AS INTEGER) AS periods,
       exp(sum(b.growth * pow(2.0, b.place - a.place)) / sum(b.seconds * pow(2.0, b.place - a.place)) * 31536000) - 1 AS yearly_yield
FROM periods a JOIN periods b
  ON a.blockchain IS NOT DISTINCT FROM b.blockchain AND a.project_contract_address IS NOT DISTINCT FROM b.project_contract_address
 AND a.token_address IS NOT DISTINCT FROM b.token_address
 AND a.side = b.side AND b.place BETWEEN a.place - 24 AND a.place
GROUP BY ALL
