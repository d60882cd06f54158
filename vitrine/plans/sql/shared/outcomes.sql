-- uses: participants
SELECT experiment_id, uuid, token, ends_at, arm, entered_at,
       count(*) FILTER (purchased_at >= entered_at AND purchased_at < ends_at) AS n_purchases,
       coalesce(sum(amount) FILTER (purchased_at >= entered_at AND purchased_at < ends_at), 0)
           AS spend,
       coalesce(sum(amount) FILTER (purchased_at < starts_at), 0) AS prior_spend
FROM participants LEFT JOIN (SELECT DISTINCT * FROM purchases) USING (uuid)
GROUP BY ALL
