SELECT DISTINCT * EXCLUDE (landed_at) FROM ${clean_addresses}
