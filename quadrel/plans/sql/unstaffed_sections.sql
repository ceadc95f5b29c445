SELECT cs.course_id, cs.sec_id, cs.semester, cs.year FROM course_section AS cs
WHERE NOT EXISTS (SELECT 1 FROM teaches AS te WHERE te.id IS NOT NULL AND te.course_id = cs.course_id AND te.sec_id = cs.sec_id AND te.semester = cs.semester AND te.year = cs.year)
