SELECT blockchain, hash AS tx_hash, block_time, from_address, to_address,
       CASE WHEN hex(data) LIKE '%' || repeat('F', 64) THEN 'unlimited amount'
            WHEN hex(data) LIKE '%5AF43D82803E903D91602B57FD5BF3' THEN 'clone deployment'
            ELSE 'inscription' END AS ending
FROM txs
WHERE hex(data) LIKE '%' || repeat('F', 64) OR hex(data) LIKE '%5AF43D82803E903D91602B57FD5BF3' OR hex(data) LIKE '%227D'
