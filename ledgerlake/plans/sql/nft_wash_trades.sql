-- Five wash-trade tests per enriched NFT trade and their OR.
WITH t AS ({{nft_trades_enriched}}),
native_moves AS (
    SELECT tr.blockchain, tr.block_number, tx.tx_index, tr.trace_address, tr.from_address,
           coalesce(tr.to_address, tr.address) AS to_address
    FROM traces tr
    JOIN txs tx ON tx.blockchain = tr.blockchain AND tx.block_number = tr.block_number AND tx.hash = tr.tx_hash
    WHERE tr.success AND tr.value > 0
      AND (tr.call_type IS NULL OR tr.call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))
), funders AS (
    SELECT blockchain, to_address AS address,
           arg_min(from_address, (block_number, tx_index,
               CASE WHEN trace_address = '' THEN []::INTEGER[]
                    ELSE list_transform(string_split(trace_address, ','), lambda x: CAST(x AS INTEGER)) END)) AS funder
    FROM native_moves GROUP BY ALL
), f AS (SELECT * FROM funders WHERE funder <> from_hex('0000000000000000000000000000000000000000')),
loans AS (SELECT DISTINCT blockchain, evt_tx_hash AS tx_hash FROM lending_events WHERE event_name = 'FlashLoan' AND amount > 0),
flags AS (
    SELECT t.*,
        coalesce(t.buyer = t.seller, false) AS same_buyer_seller,
        EXISTS (SELECT 1 FROM t r WHERE r.blockchain = t.blockchain AND r.nft_contract_address = t.nft_contract_address
                AND r.nft_token_id = t.nft_token_id AND r.buyer = t.seller AND r.seller = t.buyer) AS back_and_forth_trade,
        t.token_standard = 'erc721' AND (SELECT count(*) FROM t r WHERE r.blockchain = t.blockchain
                AND r.nft_contract_address = t.nft_contract_address AND r.nft_token_id = t.nft_token_id
                AND r.buyer = t.buyer) >= 3 AS bought_3x,
        t.token_standard = 'erc721' AND (SELECT count(*) FROM t r WHERE r.blockchain = t.blockchain
                AND r.nft_contract_address = t.nft_contract_address AND r.nft_token_id = t.nft_token_id
                AND r.seller = t.seller) >= 3 AS sold_3x,
        coalesce((fb.funder = fs.funder) OR fb.funder = t.seller OR fs.funder = t.buyer, false) AS first_funded_by_same_wallet,
        l.tx_hash IS NOT NULL AS flashloan
    FROM t
    LEFT JOIN f fb ON fb.blockchain = t.blockchain AND fb.address = t.buyer
    LEFT JOIN f fs ON fs.blockchain = t.blockchain AND fs.address = t.seller
    LEFT JOIN loans l ON l.blockchain = t.blockchain AND l.tx_hash = t.tx_hash
)
SELECT blockchain, tx_hash, sub_tx_trade_id, buyer, seller, nft_contract_address, nft_token_id,
       same_buyer_seller, back_and_forth_trade, bought_3x, sold_3x, first_funded_by_same_wallet, flashloan,
       same_buyer_seller OR back_and_forth_trade OR bought_3x OR sold_3x OR first_funded_by_same_wallet OR flashloan
           AS is_wash_trade
FROM flags
