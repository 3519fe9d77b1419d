-- Daily number of wallets with a positive balance per token.
SELECT blockchain, token_standard, contract_address, day, count(DISTINCT wallet_address) AS holders
FROM ({{daily_balances}}) b GROUP BY ALL
