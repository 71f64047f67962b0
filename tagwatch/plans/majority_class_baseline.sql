, c as (select room, activity, count(*) as m from examples group by all),
ranked as (
    select *, sum(m) over (partition by room) as n,
           row_number() over (partition by room order by m desc, activity) as rk
    from c
)
select room, activity as majority_activity, n as examples, m / n as accuracy, (m / n) * 2.0 * m / (m + n) as f1
from ranked where rk = 1
