, sizes as (select room, activity, count(*) as n from examples where room = 2 group by all),
copies as (
    select e.*, c.copy
    from examples e join sizes s using (room, activity),
         lateral (select unnest(range(1, cast(ceil(3500.0 / s.n) as bigint) + 1)) as copy) c
),
ranked as (
    select *, row_number() over (
        partition by room, activity
        order by cast(('0x' || substr(md5(concat_ws(':', 12, reading_id, copy)), 1, 8)) as bigint), reading_id, copy
    ) as rk
    from copies
)
select reading_id, cast(copy as integer) as copy, time_s, acc_frontal, acc_vertical, acc_lateral,
       antenna_id, rssi, phase, frequency, activity
from ranked where rk <= 3500
