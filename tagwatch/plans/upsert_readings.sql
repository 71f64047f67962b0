, delivered as (select * from good_lines where accepted_),
store as (
    select r.*, t.file_name from readings r left join trials t using (trial_id)
)
select 'store' as source, reading_id, trial_id, file_name, line_no, time_s, acc_frontal, acc_vertical, acc_lateral,
       antenna_id, rssi, phase, frequency, activity
from store s
where s.file_name is null or s.file_name not in (select file_name from delivered)
union all
select 'delivery', null, null, file_name, line_no, time_s, acc_frontal, acc_vertical, acc_lateral,
       antenna_id, rssi, phase, frequency, activity
from delivered
