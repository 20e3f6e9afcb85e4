SELECT * REPLACE (CASE WHEN field = 'Arts and Humanities' THEN 'Humanities' ELSE domain END AS domain) FROM works_flat
