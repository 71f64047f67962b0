select trial_id, time_s, count(*) as readings, min(line_no) as min_line_no, max(line_no) as max_line_no
from readings group by trial_id, time_s having count(*) >= 2
