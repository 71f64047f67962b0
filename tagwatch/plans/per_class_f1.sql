, scored as (
    select room, activity,
        case when acc_vertical < 0.4 then 3 when acc_vertical >= 0.9 then 4 when acc_frontal >= 0.72 then 2 else 1 end as prediction
    from examples where u_ >= 0.8
),
grid as (select distinct room, c.activity from scored, (select unnest([1, 2, 3, 4]) as activity) c),
counts as (
    select g.room, g.activity,
        (select count(*) from scored s where s.room = g.room and s.activity = g.activity) as t,
        (select count(*) from scored s where s.room = g.room and s.prediction = g.activity) as p,
        (select count(*) from scored s where s.room = g.room and s.activity = g.activity and s.prediction = g.activity) as tp
    from grid g
)
select room, activity, t as true_rows, p as predicted_rows, tp as correct,
       case when p > 0 then tp / p end as precision,
       case when t > 0 then tp / t end as recall,
       case when t + p > 0 then 2.0 * tp / (t + p) end as f1
from counts
