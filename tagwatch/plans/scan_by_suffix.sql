select file_name, line_no, time_s as c0, acc_frontal as c1, acc_vertical as c2, acc_lateral as c3,
       cast(antenna_id as double) as c4, rssi as c5, phase as c6, frequency as c7, cast(activity as double) as c8
from good_lines where accepted_
