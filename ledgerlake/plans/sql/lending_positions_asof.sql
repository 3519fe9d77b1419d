-- Running borrow and supply position per account and market at every ledger event.
WITH u AS (
    SELECT blockchain, project, token_address, borrower AS account, 'borrow' AS side, tx_hash, evt_index,
           transaction_type, block_time, block_number, amount FROM ({{lending_borrow_ledger}}) b
    UNION ALL
    SELECT blockchain, project, token_address, depositor, 'supply', tx_hash, evt_index, transaction_type, block_time,
           block_number, amount FROM ({{lending_supply_ledger}}) s
)
SELECT blockchain, project, token_address, account, side, tx_hash, evt_index, transaction_type, block_time, amount,
       sum(amount) OVER (PARTITION BY blockchain, project, token_address, account, side
                         ORDER BY block_number, evt_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position
FROM u
