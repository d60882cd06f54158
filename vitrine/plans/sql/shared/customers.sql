SELECT DISTINCT *,
       CASE WHEN man = 1 AND woman = 0 THEN 'man'
            WHEN man = 0 AND woman = 1 THEN 'woman' ELSE 'other' END AS gender
FROM session_features
