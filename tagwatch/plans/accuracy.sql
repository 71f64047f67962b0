, scored as (
    select room, activity,
        case when acc_vertical < 0.4 then 3 when acc_vertical >= 0.9 then 4 when acc_frontal >= 0.72 then 2 else 1 end as prediction
    from examples where u_ >= 0.8
)
select room, count(*) as examples, count(*) filter (where prediction = activity) as correct,
       count(*) filter (where prediction = activity) / count(*) as accuracy
from scored group by room
