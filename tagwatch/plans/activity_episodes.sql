, marked as (
    select *, lag(activity) over in_order as before
    from readings
    where activity is not null
    window in_order as (partition by trial_id order by line_no, reading_id)
),
numbered as (
    select *,
        sum(case when activity is distinct from before then 1 else 0 end)
            over (partition by trial_id order by line_no, reading_id rows unbounded preceding) as episode_no
    from marked
)
select trial_id, cast(episode_no as bigint) as episode_no, any_value(activity) as activity,
       max(case when activity is distinct from before then before end) as previous_activity,
       count(*) as readings,
       first(time_s order by line_no, reading_id) as start_s,
       last(time_s order by line_no, reading_id) as end_s
from numbered
group by trial_id, episode_no
