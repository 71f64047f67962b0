select reading_id, 1 as copy, room, time_s, acc_frontal, acc_vertical, acc_lateral, antenna_id, rssi, phase,
       frequency, activity
from examples where room = 1
