-- Pearson r for every ordered pair of the fourteen patient columns.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
k AS (SELECT row_number() OVER () AS rid, CAST(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE) FROM d),
l AS (UNPIVOT k ON age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target INTO NAME c VALUE v)
SELECT x.c AS x_column, y.c AS y_column, CAST(regr_count(y.v, x.v) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y.v, x.v) >= 2 AND regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
            THEN CASE WHEN x.c = y.c THEN 1.0 ELSE regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v)) END END AS r
FROM l x JOIN l y ON x.rid = y.rid GROUP BY 1, 2
