SELECT id AS instructor_id, name FROM instructor
