WITH timed AS (
    SELECT txntype, created, transaction_commitat_local AS done,
           if(done >= created, (epoch_us(done) - epoch_us(created)) // 1000, NULL) AS delay
    FROM ${latest_rows}
    WHERE settled AND created IS NOT NULL
)
SELECT txntype, isodow(created)::INT AS weekday, hour(created)::INT AS hour,
       count(*) AS transactions,
       count(*) - count(done) AS uncommitted,
       count(*) FILTER (done < created) AS backwards,
       list(delay ORDER BY delay NULLS LAST)[(50 * count(delay) + 99) // 100] AS p50_ms,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_ms,
       count(delay) FILTER (done::DATE > created::DATE) AS later_day
FROM timed
GROUP BY ALL
