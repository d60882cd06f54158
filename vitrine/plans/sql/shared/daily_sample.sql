-- uses: participants
SELECT d.experiment_id, stratum, arm, coalesce(sum(amount), 0) AS spend
FROM (SELECT experiment_id, unnest(range(starts_at, ends_at, INTERVAL 1 DAY))::DATE AS stratum
      FROM experiments) d
LEFT JOIN participants p ON p.experiment_id = d.experiment_id AND entered_at::DATE <= stratum
LEFT JOIN (SELECT DISTINCT * FROM purchases) b
  ON b.uuid = p.uuid AND purchased_at >= entered_at AND purchased_at::DATE <= stratum
GROUP BY d.experiment_id, stratum, arm, p.uuid
