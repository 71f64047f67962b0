select reading_id, room,
       [time_s, acc_frontal, acc_vertical, acc_lateral, cast(antenna_id as double), rssi, phase, frequency] as features,
       activity
from examples
