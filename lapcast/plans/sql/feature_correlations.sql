SELECT race_id, col_a, col_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS r
FROM _correlated_pairs
GROUP BY race_id, col_a, col_b
