-- Deposits and withdrawals with numbered validators; withdrawals from 20 coins up return the stake of up to 32.
WITH flows AS (
    SELECT *, row_number() OVER (PARTITION BY blockchain, contract_address, event_name ORDER BY evt_block_number, evt_index) - 1 AS flow_index
    FROM (SELECT DISTINCT blockchain, contract_address, event_name, evt_block_time, evt_block_number, evt_tx_hash, evt_index, account, amount
          FROM protocol_events WHERE event_name IN ('Deposit', 'Withdrawal'))
), validators AS (
    SELECT blockchain, contract_address, account,
           row_number() OVER (PARTITION BY blockchain, contract_address ORDER BY first_index) - 1 AS validator_index
    FROM (SELECT blockchain, contract_address, account, min(flow_index) AS first_index
          FROM flows WHERE event_name = 'Deposit' GROUP BY blockchain, contract_address, account)
), split AS (
    SELECT *, CASE WHEN event_name = 'Withdrawal' AND amount >= 20000000000000000000
                   THEN least(amount, 32000000000000000000) ELSE 0 END AS returned_raw FROM flows
)
SELECT f.blockchain, f.contract_address, evt_block_time AS block_time, evt_block_number AS block_number, evt_tx_hash AS tx_hash, evt_index,
       lower(event_name) AS flow, flow_index, f.account AS validator, validator_index,
       CASE WHEN event_name = 'Deposit' THEN amount ELSE 0 END AS staked_raw, returned_raw,
       CASE WHEN event_name = 'Withdrawal' THEN amount - returned_raw ELSE 0 END AS rewards_raw
FROM split f LEFT JOIN validators v ON v.blockchain = f.blockchain AND v.contract_address = f.contract_address AND v.account = f.account
