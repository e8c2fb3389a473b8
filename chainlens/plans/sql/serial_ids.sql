-- uses: chain
SELECT row_number() OVER (ORDER BY number, hash) AS id, number AS height, hash FROM blocks_d
