, known as (
    select reading_id, trial_id, cast(round(time_s * 1000) as bigint) as ms, acc_frontal, acc_vertical, acc_lateral
    from readings
    where isfinite(time_s) and isfinite(acc_frontal) and isfinite(acc_vertical) and isfinite(acc_lateral)
)
select reading_id, trial_id, count(*) over recent as readings,
    avg(acc_frontal) over recent as mean_frontal,
    case when stddev_pop(acc_frontal) over recent < 1e-6 then 0 else stddev_pop(acc_frontal) over recent end as spread_frontal,
    avg(acc_frontal * acc_frontal) over recent as energy_frontal,
    avg(acc_vertical) over recent as mean_vertical,
    case when stddev_pop(acc_vertical) over recent < 1e-6 then 0 else stddev_pop(acc_vertical) over recent end as spread_vertical,
    avg(acc_vertical * acc_vertical) over recent as energy_vertical,
    avg(acc_lateral) over recent as mean_lateral,
    case when stddev_pop(acc_lateral) over recent < 1e-6 then 0 else stddev_pop(acc_lateral) over recent end as spread_lateral,
    avg(acc_lateral * acc_lateral) over recent as energy_lateral
from known
window recent as (partition by trial_id order by ms range between 5000 preceding and current row)
