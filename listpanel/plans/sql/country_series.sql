SELECT date, levels FROM ${country_panel} WHERE country = 'Russia' ORDER BY date
