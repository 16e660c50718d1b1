WITH v AS (SELECT * REPLACE (trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode) FROM area_mode_survey),
g AS (
  SELECT year, lga_name, avg(mode_share) FILTER (travel_mode = 'public transport') AS y,
         avg(nullif(trip_avg_time, 0)) FILTER (travel_mode = 'public transport') - avg(nullif(trip_avg_time, 0)) FILTER (travel_mode = 'vehicle driver') AS a,
         avg(trip_avg_distance) FILTER (travel_mode = 'public transport') - avg(trip_avg_distance) FILTER (travel_mode = 'vehicle driver') AS b
  FROM v GROUP BY 1, 2
),
d AS (SELECT trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, avg(cbd_distance) AS c FROM area_profile GROUP BY 1),
o AS (SELECT y, a, b, c FROM g JOIN d USING (lga_name) WHERE y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL),
m AS (
  SELECT count(*) AS n, avg(y) AS my, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, var_pop(y) AS yy, var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc,
         covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc, covar_pop(a, y) AS ay, covar_pop(b, y) AS bya, covar_pop(c, y) AS cy
  FROM o
),
-- The inverse of the predictors' covariances, by cofactors.
i AS (
  SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det FROM m
),
j AS (
  SELECT *, (bb * cc - bc * bc) / det AS iaa, (aa * cc - ac * ac) / det AS ibb, (aa * bb - ab * ab) / det AS icc,
         (ac * bc - ab * cc) / det AS iab, (ab * bc - ac * bb) / det AS iac, (ab * ac - aa * bc) / det AS ibc
  FROM i
),
k AS (SELECT *, iaa * ay + iab * bya + iac * cy AS ka, iab * ay + ibb * bya + ibc * cy AS kb, iac * ay + ibc * bya + icc * cy AS kc FROM j),
r AS (SELECT *, yy - ka * ay - kb * bya - kc * cy AS rest, (yy - ka * ay - kb * bya - kc * cy) / (n - 4) AS noise FROM k)
SELECT 'intercept' AS term, my - ka * ma - kb * mb - kc * mc AS coefficient,
       sqrt(noise * (1 + ma * ma * iaa + mb * mb * ibb + mc * mc * icc + 2 * (ma * mb * iab + ma * mc * iac + mb * mc * ibc))) AS std_error,
       n AS observations, 1 - rest / yy AS r_squared FROM r
UNION ALL SELECT 'time_gap', ka, sqrt(noise * iaa), n, 1 - rest / yy FROM r
UNION ALL SELECT 'distance_gap', kb, sqrt(noise * ibb), n, 1 - rest / yy FROM r
UNION ALL SELECT 'cbd_distance', kc, sqrt(noise * icc), n, 1 - rest / yy FROM r
