SELECT image.*, log_offset AS last_offset FROM current_students
