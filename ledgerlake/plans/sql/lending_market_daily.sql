-- Daily USD flows per lending market and type, net token change of each ledger, and event count.
WITH u AS (
    SELECT blockchain, project, version, token_address, transaction_type, block_time, amount, amount_usd, 'borrow' AS side
    FROM ({{lending_borrow_ledger}}) b
    UNION ALL
    SELECT blockchain, project, version, token_address, transaction_type, block_time, amount, amount_usd, 'supply'
    FROM ({{lending_supply_ledger}}) s
)
SELECT blockchain, project, version, token_address, CAST(timezone('UTC', block_time) AS DATE) AS day,
       coalesce(sum(abs(amount_usd)) FILTER (WHERE transaction_type = 'borrow'), 0) AS borrowed_usd,
       coalesce(sum(abs(amount_usd)) FILTER (WHERE transaction_type = 'repay'), 0) AS repaid_usd,
       coalesce(sum(abs(amount_usd)) FILTER (WHERE transaction_type = 'borrow_liquidation'), 0) AS borrow_liquidated_usd,
       coalesce(sum(abs(amount_usd)) FILTER (WHERE transaction_type = 'deposit'), 0) AS supplied_usd,
       coalesce(sum(abs(amount_usd)) FILTER (WHERE transaction_type = 'withdraw'), 0) AS withdrawn_usd,
       coalesce(sum(abs(amount_usd)) FILTER (WHERE transaction_type = 'deposit_liquidation'), 0) AS collateral_liquidated_usd,
       coalesce(sum(amount) FILTER (WHERE side = 'borrow'), 0) AS net_borrow_amount,
       coalesce(sum(amount) FILTER (WHERE side = 'supply'), 0) AS net_supply_amount,
       count(*) AS events
FROM u GROUP BY blockchain, project, version, token_address, 5
