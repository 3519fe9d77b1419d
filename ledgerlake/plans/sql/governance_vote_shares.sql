-- Each vote with its weight and its percentage of all votes on the proposal.
WITH v AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM protocol_events WHERE event_name = 'VoteCast')
SELECT blockchain, evt_tx_hash AS tx_hash, evt_index, evt_block_time AS block_time, contract_address AS dao_address, proposal_id,
       account AS voter_address, CASE support WHEN 0 THEN 'against' WHEN 1 THEN 'for' WHEN 2 THEN 'abstain' END AS support,
       CAST(votes AS DOUBLE) / 1e18 AS votes,
       100 * CAST(votes AS DOUBLE) / nullif(sum(CAST(votes AS DOUBLE)) OVER (PARTITION BY blockchain, contract_address, proposal_id), 0) AS votes_share
FROM v
