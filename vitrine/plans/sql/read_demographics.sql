-- uses: demographics
SELECT seq, uuid, age, man, woman FROM demographics
