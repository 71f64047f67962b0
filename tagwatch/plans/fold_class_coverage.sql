, grid as (
    select r.room, f.fold, a.activity
    from (select unnest([1, 2]) as room) r,
         (select cast(unnest(range(10)) as integer) as fold) f,
         (select unnest([1, 2, 3, 4]) as activity) a
),
c as (
    select room, cast(floor(u_ * 10) as integer) as fold, activity, count(*) as n
    from examples group by all
)
select g.room, g.fold, g.activity, coalesce(c.n, 0) as examples
from grid g left join c using (room, fold, activity)
