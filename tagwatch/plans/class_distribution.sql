, c as (select room, activity, count(*) as n from room_readings where activity is not null group by all),
grid as (select r.room, a.activity, a.label from (select unnest([1, 2]) as room) r, activity_codes a),
tot as (select room, sum(n) as total from c group by room)
select g.room, g.activity, g.label, coalesce(c.n, 0) as readings,
       case when tot.total > 0 then coalesce(c.n, 0) / tot.total end as share
from grid g left join c using (room, activity) left join tot using (room)
