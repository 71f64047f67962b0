, spans as (
    select r.trial_id, m.room, t.subject_id,
        min(t.started_at + to_microseconds(cast(round(r.time_s * 1000000) as bigint))) as starts,
        max(t.started_at + to_microseconds(cast(round(r.time_s * 1000000) as bigint))) as ends
    from readings r join trials t using (trial_id) join trial_meta m using (trial_id)
    where isfinite(r.time_s)
    group by all
)
select a.trial_id as trial_a, b.trial_id as trial_b,
    coalesce(a.subject_id = b.subject_id, false) as same_subject,
    coalesce(a.room = b.room, false) as same_room,
    greatest(a.starts, b.starts) as overlap_start,
    least(a.ends, b.ends) as overlap_end
from spans a join spans b on a.trial_id < b.trial_id and a.starts <= b.ends and b.starts <= a.ends
where a.subject_id = b.subject_id or a.room = b.room
