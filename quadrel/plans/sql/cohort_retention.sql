WITH firsts AS (SELECT id, min(year) AS cohort_year FROM takes GROUP BY id),
     sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM firsts GROUP BY cohort_year),
     grid AS (SELECT s.*, y.year FROM sizes s JOIN (SELECT DISTINCT year FROM takes) y ON y.year >= s.cohort_year)
SELECT g.cohort_year, g.year, g.cohort_size, count(DISTINCT t.id) AS enrolled, count(DISTINCT t.id) / g.cohort_size AS retention
FROM grid g JOIN firsts f ON f.cohort_year = g.cohort_year LEFT JOIN takes t ON t.id = f.id AND t.year = g.year
GROUP BY g.cohort_year, g.year, g.cohort_size
