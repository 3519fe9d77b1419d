-- Each contract's root creator through up to five factory levels, with code reuse rank and self-destruct flag.
WITH c AS (
    SELECT *, CASE WHEN trace_address = '' THEN []::INTEGER[]
                   ELSE list_transform(string_split(trace_address, ','), lambda x: CAST(x AS INTEGER)) END AS path
    FROM traces WHERE type = 'create' AND success AND address IS NOT NULL
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY blockchain, address
                                                ORDER BY block_number DESC, tx_index DESC, path DESC) AS rn FROM c)
    WHERE rn = 1
), e AS (SELECT blockchain, address, from_address AS parent FROM latest),
climb AS (
    SELECT l.*, p1.parent AS c1, p2.parent AS c2, p3.parent AS c3, p4.parent AS c4, p5.parent AS c5
    FROM latest l
    LEFT JOIN e p1 ON p1.blockchain = l.blockchain AND p1.address = l.from_address
    LEFT JOIN e p2 ON p2.blockchain = l.blockchain AND p2.address = p1.parent
    LEFT JOIN e p3 ON p3.blockchain = l.blockchain AND p3.address = p2.parent
    LEFT JOIN e p4 ON p4.blockchain = l.blockchain AND p4.address = p3.parent
    LEFT JOIN e p5 ON p5.blockchain = l.blockchain AND p5.address = p4.parent
), d AS (
    SELECT blockchain, address, block_number, tx_index,
           CASE WHEN trace_address = '' THEN []::INTEGER[]
                ELSE list_transform(string_split(trace_address, ','), lambda x: CAST(x AS INTEGER)) END AS path
    FROM traces WHERE type = 'suicide' AND success AND address IS NOT NULL
)
SELECT k.blockchain, k.address AS contract_address, k.from_address AS trace_creator_address,
       coalesce(k.c5, k.c4, k.c3, k.c2, k.c1, k.from_address) AS creator_address,
       CAST((k.c1 IS NOT NULL)::INT + (k.c2 IS NOT NULL)::INT + (k.c3 IS NOT NULL)::INT + (k.c4 IS NOT NULL)::INT
            + (k.c5 IS NOT NULL)::INT AS INTEGER) AS depth,
       list_filter([k.from_address, k.c1, k.c2, k.c3, k.c4, k.c5], lambda x: x IS NOT NULL) AS creator_address_lineage,
       k.block_time AS created_time, k.block_number AS created_block_number, k.tx_hash AS created_tx_hash,
       tx.from_address AS created_tx_from, CAST(octet_length(k.code) AS BIGINT) AS code_bytelength,
       rank() OVER (PARTITION BY k.blockchain, k.code ORDER BY k.block_number, k.tx_index) AS code_deploy_rank,
       EXISTS (SELECT 1 FROM d WHERE d.blockchain = k.blockchain AND d.address = k.address
               AND (d.block_number, d.tx_index, d.path) > (k.block_number, k.tx_index, k.path)) AS is_self_destruct
FROM climb k LEFT JOIN txs tx ON tx.blockchain = k.blockchain AND tx.hash = k.tx_hash
