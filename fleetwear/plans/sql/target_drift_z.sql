WITH tested AS (
    SELECT fleet_id, count(*) FILTER (cohort = 'reference') AS n_reference,
           count(*) FILTER (cohort = 'current') AS n_current,
           avg(needs_replacement) FILTER (cohort = 'reference') AS rate_reference,
           avg(needs_replacement) FILTER (cohort = 'current') AS rate_current,
           (rate_current - rate_reference)
               / nullif(sqrt(var_pop(needs_replacement) * (1 / n_reference + 1 / n_current)), 0) AS z,
           z * z AS statistic, 1 AS dof
    FROM computers
    WHERE needs_replacement IN (0, 1) AND cohort IN ('reference', 'current')
    GROUP BY fleet_id
    HAVING n_reference > 0 AND n_current > 0
),
tails AS (
    -- One minus the series of the regularised lower incomplete gamma function.
    SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic > 1000 + 2 * dof THEN 0 ELSE 1 - list_sum(list_transform(
        range(3000), lambda k: exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
    )) END AS tail
    FROM tested
)
SELECT * EXCLUDE (tail, statistic, dof),
       CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value, coalesce(tail < 0.05, false) AS drifted
FROM tails
