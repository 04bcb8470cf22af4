SELECT * FROM ${current_records} WHERE contains(user_login, 'moth')
