-- Genre by the five nearest training rows (Manhattan on z-scores), brute force over all pairs.
WITH r AS (
  SELECT row_id, genre, user_rating AS f1, CAST(reviews AS DOUBLE) AS f2, CAST(price AS DOUBLE) AS f3, CAST(year AS DOUBLE) AS f4
  FROM books WHERE genre IS NOT NULL AND user_rating IS NOT NULL AND reviews IS NOT NULL AND price IS NOT NULL AND year IS NOT NULL),
s AS (SELECT avg(f1) m1, coalesce(nullif(stddev_pop(f1), 0), 1) s1, avg(f2) m2, coalesce(nullif(stddev_pop(f2), 0), 1) s2,
             avg(f3) m3, coalesce(nullif(stddev_pop(f3), 0), 1) s3, avg(f4) m4, coalesce(nullif(stddev_pop(f4), 0), 1) s4 FROM r),
z AS (SELECT row_id, genre, (f1 - m1) / s1 AS z1, (f2 - m2) / s2 AS z2, (f3 - m3) / s3 AS z3, (f4 - m4) / s4 AS z4,
             CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 15)) AS BIGINT) AS hk FROM r, s),
sp AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY hk, row_id) <= ceil(0.3 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split FROM z),
nn AS (SELECT * FROM (
  SELECT q.row_id AS qid, t.row_id AS tid, t.genre AS tg,
         row_number() OVER (PARTITION BY q.row_id ORDER BY round(abs(q.z1 - t.z1) + abs(q.z2 - t.z2) + abs(q.z3 - t.z3) + abs(q.z4 - t.z4), 9), t.row_id) AS rn
  FROM sp q JOIN sp t ON t.split = 'train') WHERE rn <= 5),
v AS (SELECT qid, tg, count(*) AS c FROM nn GROUP BY 1, 2),
p AS (SELECT qid, tg AS predicted FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY c DESC, tg) AS o FROM v) WHERE o = 1)
SELECT sp.row_id, sp.split, sp.genre, p.predicted FROM sp LEFT JOIN p ON p.qid = sp.row_id
