, c as (
    select room, gender, activity, count(*) as examples, count(distinct trial_id) as trials
    from examples group by room, gender, activity
)
select room, gender, activity, examples, trials,
       examples / sum(examples) over (partition by room, gender) as share
from c
