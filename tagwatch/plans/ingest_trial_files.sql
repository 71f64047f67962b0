select file_name, line_no, delivered_at, time_s, acc_frontal, acc_vertical, acc_lateral, antenna_id, rssi, phase,
       frequency, activity, room, trial_no, gender
from good_lines where accepted_
