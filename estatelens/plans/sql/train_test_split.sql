WITH clean AS ({clean_districts})
SELECT district_id,
       CAST('0x' || substr(md5('42:' || CAST(district_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 2000 AS is_test
FROM clean
