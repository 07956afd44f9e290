-- Binned joint counts of every ordered pair of continuous measures, by target.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
m AS (SELECT min(age) a0, max(age) a1, min(trestbps) b0, max(trestbps) b1, min(chol) c0, max(chol) c1,
             min(thalach) t0, max(thalach) t1, min(oldpeak) o0, max(oldpeak) o1 FROM d),
k AS (SELECT row_number() OVER () AS rid, target,
  CASE WHEN age IS NULL THEN NULL WHEN a1 = a0 THEN 1 ELSE least(CAST(floor((age - a0) / ((a1 - a0) / 10.0)) AS INTEGER) + 1, 10) END AS age,
  CASE WHEN trestbps IS NULL THEN NULL WHEN b1 = b0 THEN 1 ELSE least(CAST(floor((trestbps - b0) / ((b1 - b0) / 10.0)) AS INTEGER) + 1, 10) END AS trestbps,
  CASE WHEN chol IS NULL THEN NULL WHEN c1 = c0 THEN 1 ELSE least(CAST(floor((chol - c0) / ((c1 - c0) / 10.0)) AS INTEGER) + 1, 10) END AS chol,
  CASE WHEN thalach IS NULL THEN NULL WHEN t1 = t0 THEN 1 ELSE least(CAST(floor((thalach - t0) / ((t1 - t0) / 10.0)) AS INTEGER) + 1, 10) END AS thalach,
  CASE WHEN oldpeak IS NULL THEN NULL WHEN o1 = o0 THEN 1 ELSE least(CAST(floor((oldpeak - o0) / ((o1 - o0) / 10.0)) AS INTEGER) + 1, 10) END AS oldpeak
  FROM d, m)
SELECT x.measure AS x_measure, y.measure AS y_measure, x.bin AS x_bin, y.bin AS y_bin, x.target, count(*) AS n_rows
FROM (UNPIVOT k ON age, trestbps, chol, thalach, oldpeak INTO NAME measure VALUE bin) x
JOIN (UNPIVOT k ON age, trestbps, chol, thalach, oldpeak INTO NAME measure VALUE bin) y ON x.rid = y.rid
GROUP BY 1, 2, 3, 4, 5
