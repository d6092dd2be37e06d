-- A period's own part of a profile is made of the Fourier waves whose shortest whole period it is.
WITH series AS (
    SELECT area_id, ts, (frequency_hz - nominal_hz) * 1000 AS x FROM kept_readings WHERE frequency_hz IS NOT NULL
), detrended AS (
    SELECT area_id, (floor(epoch(ts) / 60)::BIGINT % 240 + 240) % 240 AS slot, epoch(ts) AS second,
           x - avg(x) OVER (PARTITION BY area_id ORDER BY epoch_us(ts)
                            RANGE BETWEEN 3600000000 PRECEDING AND 3599999999 FOLLOWING) AS rest
    FROM series
), variations AS (
    SELECT area_id,
           if(max(second) - min(second) >= 2 * 120 * 60 AND avg(rest * rest) > 1e-18, avg(rest * rest), NULL) AS variation
    FROM detrended
    GROUP BY area_id
), profiles AS (
    SELECT area_id, slot % 120 AS phase, coalesce(avg(rest) FILTER (slot < 120), 0) / 120 AS even,
           coalesce(avg(rest) FILTER (slot >= 120), 0) / 120 AS odd
    FROM detrended
    GROUP BY ALL
), waves AS (
    SELECT area_id, wave, sum(even * cos(angle)) AS a, sum(even * sin(angle)) AS b,
           sum(odd * cos(angle)) AS c, sum(odd * sin(angle)) AS d
    FROM (SELECT *, 2 * pi() * (wave * phase % 120) / 120 AS angle FROM profiles, range(1, 120) AS numbers(wave))
    GROUP BY ALL
), periods AS (
    SELECT area_id, 120 // gcd(120, wave) AS period_steps, sum((a * c + b * d) / variation) AS share,
           sum((a * a + b * b + c * c + d * d) / 2 / variation) AS total
    FROM waves JOIN variations USING (area_id)
    GROUP BY ALL
)
SELECT area_id, period_steps, period_steps * 60::DOUBLE AS period_seconds, share,
       if(total > 1e-6, share / total, NULL) AS agreement,
       coalesce(share >= 0.01 AND agreement >= 0.8, false) AS is_cycle
FROM periods
