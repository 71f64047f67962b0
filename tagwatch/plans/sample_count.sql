, rooms as (select unnest([1, 2]) as room),
s as (
    select m.room, count(*) as rows, count(distinct s.reading_id) as readings
    from sensor_readings s join trial_meta m using (trial_id)
    where m.room in (1, 2) group by m.room
)
select r.room, coalesce(s.rows, 0) as rows, coalesce(s.readings, 0) as readings
from rooms r left join s using (room)
