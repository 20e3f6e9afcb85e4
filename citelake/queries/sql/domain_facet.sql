-- uses: served
SELECT 0 AS place, 'All' AS domain
UNION ALL
SELECT row_number() OVER (ORDER BY domain)::INT, domain FROM served WHERE domain IS NOT NULL GROUP BY domain
