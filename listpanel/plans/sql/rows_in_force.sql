SELECT date, prior_history.*
FROM prior_history JOIN ${panel_dates}
    ON rep_date <= date AND (removal_date IS NULL OR removal_date > date)
