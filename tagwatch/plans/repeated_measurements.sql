, t as (
    select trial_id, time_s, acc_frontal, acc_vertical, acc_lateral, antenna_id, rssi, phase, frequency, activity, count(*) as n
    from readings group by all
)
select trial_id, sum(n) as readings, count(*) as distinct_measurements, sum(n) - count(*) as repeated_readings
from t group by trial_id
