-- Token and native transfers recovered from successful plain calls by their 4-byte selector.
WITH c AS (
    SELECT *, lower(substr(hex(input), 1, 8)) AS sel, hex(input) AS h, octet_length(input) AS len
    FROM traces WHERE success AND call_type = 'call'
), k AS (
    SELECT *, CASE sel WHEN 'a9059cbb' THEN 'transfer' WHEN '23b872dd' THEN 'transferFrom'
                       WHEN '40c10f19' THEN 'mint' END AS kind
    FROM c
), w AS (
    -- word i of the arguments is hex characters 9 + 64 (i - 1) .. 8 + 64 i
    SELECT *, substr(h, 9, 64) AS w1, substr(h, 73, 64) AS w2, substr(h, 137, 64) AS w3 FROM k
), a AS (
    SELECT *, CASE WHEN kind = 'transferFrom' THEN w3 ELSE w2 END AS amount_word FROM w
), tok AS (
    SELECT blockchain, tx_hash, trace_address, block_time, kind AS call_kind, to_address AS token_address,
           CASE kind WHEN 'transferFrom' THEN from_hex(substr(w1, 25, 40))
                     WHEN 'mint' THEN from_hex('0000000000000000000000000000000000000000') ELSE from_address END AS transfer_from,
           CASE kind WHEN 'transferFrom' THEN from_hex(substr(w2, 25, 40)) ELSE from_hex(substr(w1, 25, 40)) END AS transfer_to,
           CAST(CAST(('0x' || substr(amount_word, 33, 32)) AS UHUGEINT) AS DECIMAL(38, 0)) AS amount_raw,
           substr(amount_word, 1, 32) = '00000000000000000000000000000000' AS high_clear,
           len >= CASE WHEN kind = 'transferFrom' THEN 100 ELSE 68 END AS long_enough,
           CAST(('0x' || substr(amount_word, 33, 32)) AS UHUGEINT) < CAST('100000000000000000000000000000000000000' AS UHUGEINT) AS fits
    FROM a WHERE kind IS NOT NULL
)
SELECT blockchain, tx_hash, trace_address, block_time, call_kind, token_address, transfer_from, transfer_to, amount_raw
FROM (SELECT * EXCLUDE (amount_raw), CASE WHEN long_enough AND high_clear AND fits THEN amount_raw END AS amount_raw FROM tok)
WHERE amount_raw IS NOT NULL
UNION ALL
SELECT blockchain, tx_hash, trace_address, block_time, 'native', CAST(NULL AS BLOB), from_address, to_address, value
FROM k WHERE kind IS NULL AND value > 0
