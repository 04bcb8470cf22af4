SELECT * FROM ${current_records}
