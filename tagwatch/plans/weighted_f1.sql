, scored as (
    select room, activity,
        case when acc_vertical < 0.4 then 3 when acc_vertical >= 0.9 then 4 when acc_frontal >= 0.72 then 2 else 1 end as prediction
    from examples where u_ >= 0.8
),
classes as (select distinct room, activity as c from scored),
per as (
    select k.room, k.c,
        (select count(*) from scored s where s.room = k.room and s.activity = k.c) as t,
        (select count(*) from scored s where s.room = k.room and s.prediction = k.c) as p,
        (select count(*) from scored s where s.room = k.room and s.activity = k.c and s.prediction = k.c) as tp
    from classes k
),
n as (select room, count(*) as examples from scored group by room)
select n.room, n.examples, sum(per.t * 2.0 * per.tp / (per.t + per.p)) / n.examples as f1
from n join per using (room) group by n.room, n.examples
