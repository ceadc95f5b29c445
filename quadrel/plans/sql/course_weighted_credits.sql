SELECT course_id, CAST(100 + 25 * credits AS INTEGER) AS weighted FROM course
