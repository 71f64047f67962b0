, long as (
    select room, activity, 'time_s' as feature, time_s as x from examples
    union all select room, activity, 'acc_frontal', acc_frontal from examples
    union all select room, activity, 'acc_vertical', acc_vertical from examples
    union all select room, activity, 'acc_lateral', acc_lateral from examples
    union all select room, activity, 'antenna_id', antenna_id::double from examples
    union all select room, activity, 'rssi', rssi from examples
    union all select room, activity, 'phase', phase from examples
    union all select room, activity, 'frequency', frequency from examples
)
select room, activity, feature, count(*) as examples, avg(x) as mean, stddev_samp(x) as stddev
from long group by room, activity, feature
