SELECT id, name, salary FROM instructor ORDER BY name ASC NULLS LAST, id ASC LIMIT 10
