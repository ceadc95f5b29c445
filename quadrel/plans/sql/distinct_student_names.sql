SELECT DISTINCT name FROM student
