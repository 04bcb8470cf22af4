SELECT * EXCLUDE (ip_address) FROM ${typed_records}
