-- Density histogram of resting pressure: Freedman-Diaconis width 2 IQR n^(-1/3), at most 50 equal bins over the range.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
v AS (SELECT CAST(trestbps AS DOUBLE) AS x FROM d WHERE trestbps IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx,
             2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1.0 / 3) AS fd FROM v),
k AS (SELECT *, CASE WHEN fd <= 0 OR mx <= mn THEN 1 ELSE greatest(1, least(50, CAST(ceil((mx - mn) / fd) AS INTEGER))) END AS bins,
             CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi FROM s WHERE n > 0),
c AS (SELECT least(CAST(floor((v.x - k.lo) / ((k.hi - k.lo) / k.bins)) AS INTEGER) + 1, k.bins) AS bin, count(*) AS cnt FROM v, k GROUP BY 1),
b AS (SELECT CAST(r.range AS INTEGER) AS bin FROM k, range(1, k.bins + 1) r)
SELECT b.bin, k.lo + (b.bin - 1) * (k.hi - k.lo) / k.bins AS bin_low, k.lo + b.bin * (k.hi - k.lo) / k.bins AS bin_high,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS n_rows,
       coalesce(c.cnt, 0) / (k.n * ((k.lo + b.bin * (k.hi - k.lo) / k.bins) - (k.lo + (b.bin - 1) * (k.hi - k.lo) / k.bins))) AS density
FROM b CROSS JOIN k LEFT JOIN c ON b.bin = c.bin
