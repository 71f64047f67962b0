select reading_id, trial_id, room, line_no, time_s, acc_frontal, acc_vertical, acc_lateral,
       antenna_id, rssi, phase, frequency, activity
from room_readings
