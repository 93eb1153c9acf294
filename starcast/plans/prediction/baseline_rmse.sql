SELECT count(label) AS pairs, count(*) - count(label) AS unrated_pairs,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
       sqrt(avg(pow(label - (SELECT mu FROM global_mean_rating), 2))) AS mu_rmse
FROM baseline_errors
