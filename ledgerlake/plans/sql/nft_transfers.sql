-- NFT transfer events flattened to one row per token id moved.
WITH ev AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM nft_transfer_events),
x AS (
    SELECT ev.*, string_split(token_ids, ',') AS ids, string_split(amounts, ',') AS amts FROM ev
), p AS (
    SELECT x.*, i AS position FROM x, range(1, least(len(ids), len(amts)) + 1) r(i)
)
SELECT p.blockchain, p.evt_block_time AS block_time, p.evt_block_number AS block_number, p.evt_tx_hash AS tx_hash,
       p.evt_index, CAST(p.position AS INTEGER) AS position, p.contract_address,
       CASE WHEN p.event_name = 'Transfer' THEN 'erc721' ELSE 'erc1155' END AS token_standard,
       TRY_CAST(trim(p.ids[p.position]) AS DECIMAL(38, 0)) AS token_id,
       TRY_CAST(trim(p.amts[p.position]) AS DECIMAL(38, 0)) AS amount,
       p.from_address, p.to_address, p.operator, t.from_address AS tx_from
FROM p LEFT JOIN txs t ON t.blockchain = p.blockchain AND t.hash = p.evt_tx_hash
WHERE TRY_CAST(trim(p.amts[p.position]) AS DECIMAL(38, 0)) > 0
   OR (TRY_CAST(trim(p.amts[p.position]) AS DECIMAL(38, 0)) IS NULL
       AND regexp_matches(trim(p.amts[p.position]), '^0*[1-9][0-9]*$'))
