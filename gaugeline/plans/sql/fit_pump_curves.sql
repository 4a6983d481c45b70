-- The coefficients in terms of correlations and standard deviations.
WITH moments AS (
    SELECT station_id, count(*) AS running_hours,
           avg(speed) AS speed_mean, avg(lift) AS lift_mean, avg(flow) AS flow_mean,
           stddev(flow) / stddev(speed) AS per_speed, stddev(flow) / stddev(lift) AS per_lift,
           corr(speed, lift) AS sl, corr(speed, flow) AS sf, corr(lift, flow) AS lf,
           least(max(speed) - min(speed), max(lift) - min(lift), max(flow) - min(flow)) AS span
    FROM (SELECT *, outlet - inlet AS lift FROM pumping_hours)
    GROUP BY station_id HAVING running_hours >= 24
), standardised AS (
    SELECT *, if(span >= 1e-6 AND sl * sl <= 0.9999, 1 - sl * sl, NULL) AS independence,
           (sf - lf * sl) / independence AS speed_beta, (lf - sf * sl) / independence AS lift_beta
    FROM moments
)
SELECT station_id, running_hours,
       flow_mean - speed_beta * per_speed * speed_mean - lift_beta * per_lift * lift_mean
           AS intercept,
       speed_beta * per_speed AS speed_coef, lift_beta * per_lift AS lift_coef,
       speed_beta * sf + lift_beta * lf AS r_squared
FROM standardised
