SELECT dongle_serial, measure, count(*) AS polls, count(*) FILTER (entry IS NULL) AS missing,
       count(*) FILTER (entry IS NOT NULL AND entry.raw IS NULL) AS failed,
       count(*) FILTER (is_temperature AND entry.raw BETWEEN 901 AND 1000) AS sentinels,
       max(time) FILTER (entry.raw IS NOT NULL AND NOT (is_temperature AND entry.raw BETWEEN 901 AND 1000)) AS last_good
FROM {{register_words}}
GROUP BY ALL
