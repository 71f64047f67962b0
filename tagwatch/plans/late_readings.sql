, t as (
    select r.reading_id, r.trial_id,
           tr.started_at + to_microseconds(cast(round(r.time_s * 1000000) as bigint)) as event_at,
           r.received_at
    from readings r join trials tr using (trial_id)
)
select reading_id, trial_id, event_at, received_at, date_diff('microsecond', event_at, received_at) / 1e6 as delay_s
from t where date_diff('microsecond', event_at, received_at) > 600000000
