SELECT record_id, run_date, file_name, reason, record_text
FROM ${parsed_records} WHERE reason IS NOT NULL
