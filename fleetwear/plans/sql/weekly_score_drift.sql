WITH served AS (
    SELECT DISTINCT * FROM served_predictions WHERE probability BETWEEN 0 AND 1
),
weeks AS (
    SELECT fleet_id, date_trunc('week', requested_at)::DATE AS week_start, count(*) AS n,
           avg(probability) AS mean_probability, avg((probability >= 0.5)::INT) AS flagged_share,
           list(least(9, floor(10 * probability))) AS bins
    FROM served
    GROUP BY ALL
),
shares AS (
    SELECT *, list_transform(range(10), lambda k: (len(list_filter(bins, lambda b: b = k)) + 0.5) / (n + 5)) AS s
    FROM weeks
)
SELECT cur.fleet_id, cur.week_start, cur.n, cur.mean_probability, cur.flagged_share,
       list_sum(list_transform(range(1, 11), lambda k: (cur.s[k] - ref.s[k]) * ln(cur.s[k] / ref.s[k]))) AS psi
FROM shares cur LEFT JOIN shares ref ON ref.fleet_id = cur.fleet_id AND ref.week_start = cur.week_start - 7
