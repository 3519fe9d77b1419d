-- Principal and balance with interest of every lending account at the end of each day through 2024-03-10.
WITH last AS (
    SELECT DISTINCT blockchain, contract_address AS project_contract_address, reserve AS token_address, evt_block_number, evt_block_time,
           liquidity_rate, variable_borrow_rate
    FROM protocol_events WHERE event_name = 'ReserveUpdated'
    QUALIFY evt_index = max(evt_index) OVER (PARTITION BY blockchain, contract_address, reserve, evt_block_number)
), updates AS (
    SELECT blockchain, project_contract_address, token_address, 'supply' AS side, evt_block_time AS t,
           coalesce(CAST(liquidity_rate AS DOUBLE), 0) / 1e27 AS rate FROM last
    UNION ALL
    SELECT blockchain, project_contract_address, token_address, 'borrow', evt_block_time,
           coalesce(CAST(variable_borrow_rate AS DOUBLE), 0) / 1e27 FROM last
), steps AS (
    SELECT *, coalesce(1 + lag(rate) OVER w * epoch(t - lag(t) OVER w) / 31536000, 1) AS step FROM updates
    WINDOW w AS (PARTITION BY blockchain, project_contract_address, token_address, side ORDER BY t)
), indexes AS (
    SELECT *, product(step) OVER w AS idx, coalesce(lead(t) OVER w, 'infinity') AS until FROM steps
    WINDOW w AS (PARTITION BY blockchain, project_contract_address, token_address, side ORDER BY t)
), moves AS (
    SELECT blockchain, project_contract_address, token_address, 'supply' AS side, depositor AS account, block_time AS t, coalesce(amount, 0) AS amount
    FROM ({{lending_supply_ledger}})
    UNION ALL
    SELECT blockchain, project_contract_address, token_address, 'borrow', borrower, block_time, coalesce(amount, 0) FROM ({{lending_borrow_ledger}})
), shares AS (
    SELECT m.*, amount / coalesce(i.idx * (1 + i.rate * epoch(m.t - i.t) / 31536000), 1) AS share
    FROM moves m LEFT JOIN indexes i
      ON m.blockchain = i.blockchain AND m.project_contract_address = i.project_contract_address AND m.token_address = i.token_address
     AND m.side = i.side AND m.t >= i.t AND m.t < i.until
), days AS (
    SELECT a.*, timezone('UTC', d.d) AS midnight, CAST(d.d AS DATE) - 1 AS day
    FROM (SELECT DISTINCT blockchain, project_contract_address, token_address, side, account,
                 min(CAST(timezone('UTC', t) AS DATE)) OVER (PARTITION BY blockchain, project_contract_address, token_address, side, account) AS first
          FROM moves) a, generate_series(a.first + 1, DATE '2024-03-11', INTERVAL 1 DAY) d(d)
), sums AS (
    SELECT d.blockchain, d.project_contract_address, d.token_address, d.side, d.account, d.day, d.midnight, sum(s.amount) AS principal,
           sum(s.share) AS share
    FROM days d JOIN shares s ON s.blockchain = d.blockchain AND s.project_contract_address = d.project_contract_address
     AND s.token_address = d.token_address AND s.side = d.side AND s.account = d.account AND s.t < d.midnight
    GROUP BY ALL
)
SELECT s.blockchain, s.project_contract_address, s.token_address, s.side, s.account, s.day, s.principal,
       s.share * coalesce(i.idx * (1 + i.rate * epoch(s.midnight - i.t) / 31536000), 1) AS balance
FROM sums s LEFT JOIN indexes i
  ON s.blockchain = i.blockchain AND s.project_contract_address = i.project_contract_address AND s.token_address = i.token_address
 AND s.side = i.side AND s.midnight >= i.t AND s.midnight < i.until
