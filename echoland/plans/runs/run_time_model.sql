-- Each exponent is the slope of time on what the other regressor leaves unexplained of its own.
WITH logs AS (
    SELECT
        ln(percentage) AS share,
        ln(num_executors::DOUBLE * num_cores) AS cores,
        ln(elapsed_time / 1000) AS elapsed
    FROM ${timed_runs}
),
unexplained AS (
    SELECT
        *,
        share - regr_slope(share, cores) OVER () * cores AS own_share,
        cores - regr_slope(cores, share) OVER () * share AS own_cores
    FROM logs
    QUALIFY count(DISTINCT share) OVER () > 1 AND count(DISTINCT cores) OVER () > 1
        AND abs(corr(share, cores) OVER ()) < 1 - 1e-12
),
fitted AS (
    SELECT
        elapsed,
        regr_slope(elapsed, own_share) OVER () AS by_share,
        regr_slope(elapsed, own_cores) OVER () AS by_cores,
        elapsed - by_share * share - by_cores * cores AS rest
    FROM unexplained
)
SELECT
    (SELECT count(*) FROM logs) AS runs,
    avg(rest) AS intercept,
    min(by_share) AS share_exponent,
    min(by_cores) AS core_exponent,
    1 - var_pop(rest) / nullif(var_pop(elapsed), 0) AS r_squared
FROM fitted
