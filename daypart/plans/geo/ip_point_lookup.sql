SELECT * EXCLUDE (join_key) FROM ip_locations WHERE 1681917951 BETWEEN start_ip_int AND end_ip_int
