SELECT i.id, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM teaches) AS t WHERE t.id = i.id) AS sec_cnt FROM instructor AS i
