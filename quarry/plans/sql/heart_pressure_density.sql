-- Gaussian kernel density of resting pressure on a 200-point grid, Scott bandwidth.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
v AS (SELECT CAST(trestbps AS DOUBLE) AS x FROM d WHERE trestbps IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM v HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, s.mn - 3 * s.h + i * (s.mx - s.mn + 6 * s.h) / 199.0 AS gx FROM range(0, 200) t(i), s)
SELECT g.point, g.gx AS x, sum(exp(-0.5 * pow((g.gx - v.x) / s.h, 2))) / sqrt(2 * pi()) / (s.n * s.h) AS density
FROM g, v, s GROUP BY g.point, g.gx, s.n, s.h
