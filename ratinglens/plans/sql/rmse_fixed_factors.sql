SELECT count(*) AS test_count,
       sqrt(avg(power({fixed_score} - rating, 2))) AS rmse
FROM ({split}) WHERE part = 'test'
