SELECT load_id, load_ltz,
       timezone('UTC', load_ltz) AS in_utc,
       timezone('Africa/Nairobi', load_ltz) AS in_nairobi,
       timezone('Pacific/Funafuti', load_ltz) AS in_funafuti,
       timezone('Asia/Shanghai', load_ltz) AS in_shanghai
FROM file_loads
