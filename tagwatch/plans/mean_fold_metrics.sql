, scored as (
    select room, cast(floor(u_ * 10) as integer) as fold, activity,
        case when acc_vertical < 0.4 then 3 when acc_vertical >= 0.9 then 4 when acc_frontal >= 0.72 then 2 else 1 end as prediction
    from examples
),
classes as (select distinct room, fold, activity as c from scored),
per as (
    select k.room, k.fold, k.c,
        (select count(*) from scored s where s.room = k.room and s.fold = k.fold and s.activity = k.c) as t,
        (select count(*) from scored s where s.room = k.room and s.fold = k.fold and s.prediction = k.c) as p,
        (select count(*) from scored s where s.room = k.room and s.fold = k.fold and s.activity = k.c and s.prediction = k.c) as tp
    from classes k
),
n as (
    select room, fold, count(*) as n, count(*) filter (where activity = prediction) as correct
    from scored group by room, fold
),
fold_scores as (
    select n.room, n.fold, any_value(n.correct) / any_value(n.n) as accuracy,
           sum(per.t * 2.0 * per.tp / (per.t + per.p)) / any_value(n.n) as f1
    from n join per using (room, fold) group by n.room, n.fold
)
select room, cast(count(*) as integer) as folds, avg(accuracy) as accuracy, avg(f1) as f1
from fold_scores group by room
