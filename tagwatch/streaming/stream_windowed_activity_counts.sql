, timed as (
    select r.room, r.activity, r.received_at,
           date_trunc('minute', t.started_at + to_microseconds(cast(round(r.time_s * 1000000) as bigint))) as window_start
    from room_readings r join trials t using (trial_id)
)
select window_start, room, activity, count(*) as readings
from timed
where received_at <= window_start + interval 11 minute
group by all
