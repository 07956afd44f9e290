-- Records equal to an earlier one in every column but the row number.
SELECT row_id, row_number() OVER (
         PARTITION BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target ORDER BY row_id) > 1 AS is_repeat
FROM patients
