WITH ranked AS MATERIALIZED (
    SELECT date, country, (rank() OVER (PARTITION BY date ORDER BY levels DESC))::INT AS rank_no,
        levels, levels / sum(levels) OVER (PARTITION BY date) AS level_share
    FROM ${country_panel} WHERE levels > 0
)
SELECT this.*, earlier.rank_no AS previous_rank
FROM ranked this JOIN ${panel_dates} USING (date)
LEFT JOIN ranked earlier ON earlier.date = previous_date AND earlier.country = this.country
WHERE this.rank_no <= 10
