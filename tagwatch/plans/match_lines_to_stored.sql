, candidates as (
    select g.file_name, g.line_no, r.reading_id, r.time_s, r.activity,
        row_number() over (partition by g.file_name, g.line_no order by r.time_s desc, r.line_no desc, r.reading_id desc) as place
    from good_lines g
    join trials t using (file_name)
    join readings r on r.trial_id = t.trial_id and r.time_s <= g.time_s
    where g.accepted_ and not isnan(r.time_s)
)
select g.file_name, g.line_no, g.time_s, g.activity,
    c.reading_id as stored_reading_id, c.time_s as stored_time_s, c.activity as stored_activity
from good_lines g left join candidates c on c.file_name = g.file_name and c.line_no = g.line_no and c.place = 1
where g.accepted_
