-- Pearson r of electric range and base price.
SELECT CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM (SELECT CAST(electric_range AS DOUBLE) AS x, CAST(base_msrp AS DOUBLE) AS y FROM ev_registrations)
