select trial_id, file_name, room, trial_no, gender from trial_meta
