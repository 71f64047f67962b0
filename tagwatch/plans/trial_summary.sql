, agg as (
    select trial_id, count(*) as readings, max(time_s) as duration_s,
        count(*) filter (where activity = 1) as n1, count(*) filter (where activity = 2) as n2,
        count(*) filter (where activity = 3) as n3, count(*) filter (where activity = 4) as n4,
        count(*) filter (where activity is null) as nn
    from readings group by trial_id
)
select m.trial_id, m.file_name, t.subject_id, m.room, m.trial_no, m.gender,
       coalesce(a.readings, 0) as readings, a.duration_s,
       coalesce(a.n1, 0) as n_sit_bed, coalesce(a.n2, 0) as n_sit_chair, coalesce(a.n3, 0) as n_lying,
       coalesce(a.n4, 0) as n_ambulating, coalesce(a.nn, 0) as n_unlabelled
from trial_meta m join trials t using (trial_id) left join agg a using (trial_id)
