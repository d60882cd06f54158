-- Newton's method on the power series of the normal distribution function.
SELECT level,
       list_reduce(range(30)::DOUBLE[], lambda x, step: x - exp(x * x / 2) * (
           list_sum(list_transform(range(80), lambda k:
               pow(-0.5, k) * pow(x, 2 * k + 1) / gamma(k + 1) / (2 * k + 1)))
           - (level - 0.5) * sqrt(2 * pi()))) AS quantile
FROM (SELECT unnest([1 - significance, target_power]) FROM experiments
      UNION SELECT unnest([0.95, 0.8])::DOUBLE) levels(level)
