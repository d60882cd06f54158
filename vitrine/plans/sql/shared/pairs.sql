-- uses: fates, demographics, histories
SELECT d.seq AS demographic_seq, h.seq AS history_seq, f.uuid, f.n,
       f.arrived_at AS opened_at, next_at AS completed_at, next_topic AS completed_by,
       age, man, woman, n_categories, n_purchases,
       map_concat(MAP {'age': age, 'man': man, 'woman': woman}, products) AS features
FROM fates f
JOIN demographics d ON d.seq = if(topic = 'demographic', f.seq, next_seq)
JOIN histories h ON h.seq = if(topic = 'history', f.seq, next_seq)
WHERE waited AND fate = 'paired'
