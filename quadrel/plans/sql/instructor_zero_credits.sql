SELECT id, CAST(0 AS INTEGER) AS tot_cred FROM instructor
