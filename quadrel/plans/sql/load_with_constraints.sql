WITH sections AS (SELECT DISTINCT * FROM course_section WHERE course_id IN (SELECT course_id FROM course)),
     good_takes AS (SELECT DISTINCT t.* FROM takes t WHERE EXISTS (SELECT 1 FROM student s WHERE s.id = t.id)
                    AND EXISTS (SELECT 1 FROM sections s WHERE (s.course_id, s.sec_id, s.semester, s.year) = (t.course_id, t.sec_id, t.semester, t.year))),
     good_teaches AS (SELECT DISTINCT t.* FROM teaches t WHERE EXISTS (SELECT 1 FROM instructor i WHERE i.id = t.id)
                      AND EXISTS (SELECT 1 FROM sections s WHERE (s.course_id, s.sec_id, s.semester, s.year) = (t.course_id, t.sec_id, t.semester, t.year))),
     counts(name, delivered, different, loaded) AS (
       SELECT 'student', (SELECT count(*) FROM student), (SELECT count(*) FROM (SELECT DISTINCT * FROM student)), (SELECT count(*) FROM (SELECT DISTINCT * FROM student))
       UNION ALL SELECT 'instructor', (SELECT count(*) FROM instructor), (SELECT count(*) FROM (SELECT DISTINCT * FROM instructor)), (SELECT count(*) FROM (SELECT DISTINCT * FROM instructor))
       UNION ALL SELECT 'course', (SELECT count(*) FROM course), (SELECT count(*) FROM (SELECT DISTINCT * FROM course)), (SELECT count(*) FROM (SELECT DISTINCT * FROM course))
       UNION ALL SELECT 'course_section', (SELECT count(*) FROM course_section), (SELECT count(*) FROM (SELECT DISTINCT * FROM course_section)), (SELECT count(*) FROM sections)
       UNION ALL SELECT 'takes', (SELECT count(*) FROM takes), (SELECT count(*) FROM (SELECT DISTINCT * FROM takes)), (SELECT count(*) FROM good_takes)
       UNION ALL SELECT 'teaches', (SELECT count(*) FROM teaches), (SELECT count(*) FROM (SELECT DISTINCT * FROM teaches)), (SELECT count(*) FROM good_teaches))
SELECT name, delivered, delivered - different, different - loaded, loaded FROM counts
