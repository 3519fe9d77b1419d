-- All address labels stacked in one schema (duplicates across sources kept).
SELECT * FROM ({{trader_age_labels}}) a
UNION ALL SELECT * FROM ({{trader_frequency_labels}}) b
UNION ALL SELECT * FROM ({{trader_average_value_labels}}) c
UNION ALL SELECT * FROM ({{trader_dex_diversity_labels}}) d
UNION ALL SELECT * FROM ({{top_volume_trader_labels}}) e
UNION ALL SELECT * FROM ({{bot_sender_labels}}) f
UNION ALL SELECT * FROM ({{bot_contract_labels}}) g
UNION ALL SELECT * FROM ({{arbitrage_trader_labels}}) h
UNION ALL SELECT * FROM ({{sandwich_attacker_labels}}) i
UNION ALL SELECT * FROM ({{trader_status_labels}}) j
