-- uses: champion AS model, tested
SELECT cutoff, count(*) FILTER (margin >= cutoff) AS shown,
       count(*) FILTER (margin >= cutoff AND label = 1) AS tp,
       tp / shown AS precision, tp / greatest(sum(label), 1) AS recall,
       avg(((margin >= cutoff)::INT = label)::INT) AS accuracy,
       row_number() OVER (ORDER BY accuracy DESC, cutoff DESC) = 1 AS is_best
FROM tested, (SELECT DISTINCT margin AS cutoff FROM tested)
GROUP BY cutoff
