SELECT id, tot_cred, attempted, earned,
       tot_cred = attempted AS matches_attempted, tot_cred = earned AS matches_earned
FROM (SELECT s.id, s.tot_cred,
             CAST(COALESCE((SELECT SUM(c.credits) FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id), 0) AS BIGINT) AS attempted,
             CAST(COALESCE((SELECT SUM(c.credits) FROM (SELECT DISTINCT * FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id
     AND t.grade IS NOT NULL AND t.grade <> 'F'), 0) AS BIGINT) AS earned
      FROM student AS s) AS x
